"""CSV files with a header that give back exactly the text that was written.

Every value is quoted, and quotes inside are doubled, so that commas, line breaks,
backslashes and outer spaces survive. NULL is written as a backslash and an N, which tells
it from empty text; text that itself begins with a backslash gets a second one in front.
Plain files from elsewhere, which have neither, are read as they are.

A value with a line break can't be told from the end of a row in the middle of a file, so
a task reads a whole file; files are therefore kept to a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIALECT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "\\N", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to a new folder."""
    marked = {c: F.when(F.startswith(F.col(c), F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.options(**DIALECT, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with every column as text."""
    read = spark.read.options(**DIALECT, multiLine=True).csv(path)
    return read.select(*(F.when(F.startswith(F.col(c), F.lit("\\\\")), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c) for c in read.columns))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with column types taken from its values."""
    return spark.read.options(**DIALECT, multiLine=True, inferSchema=True).csv(path)


def write_inferred_types(spark: SparkSession, path: str, out_dir: str) -> None:
    """Write the type that each column's values suggest, as (position, name, type)."""
    types = [(i, name, kind) for i, (name, kind) in enumerate(read_inferred(spark, path).dtypes)]
    spark.createDataFrame(types, "position int, name string, type string").write.parquet(out_dir)


def cast_columns(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """Cast the listed columns in one projection; malformed text becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(dtype) for c in columns})
