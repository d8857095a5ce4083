"""Text sources for the activity data set's plain-text files.

Those files carry no keys: line i of the feature file, the label file
and the subject file describe the same window. :func:`scan_lines` gives every
line its 1-based position across a file or a folder of part files (in path
order) without sending the lines through one task, and :func:`zip_by_position`
pairs two such tables on that position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlab.session import materialize


def scan_lines(spark: SparkSession, path: str, out: str = "line_no") -> DataFrame:
    """(line_no, value) for every line of the text file(s) at ``path``.

    Each input split is read in order, so a row's position within its split is
    its id minus the split's smallest id. The splits' line counts are summed in
    (file path, offset) order over a table with one row per split, and each
    split's starting line is joined back. The ids are written once first, so
    every branch sees the same ids.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    raw = materialize(raw, "lines")
    splits = raw.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    ordered = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first_id", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).alias(out), "value"
    )


def zip_by_position(driving: DataFrame, other: DataFrame, on: str = "line_no") -> DataFrame:
    """Pair each row of ``driving`` with the row of ``other`` at the same position.

    The driving side decides: surplus rows of ``other`` are ignored, and a
    driving row without a partner fails the job.
    """
    other_cols = [c for c in other.columns if c != on]
    marked = other.withColumn("_present", F.lit(True))
    joined = driving.join(marked, on, "left")
    check = F.when(
        F.col("_present").isNull(), F.raise_error(F.concat(F.lit("no partner for line "), F.col(on).cast("string")))
    )
    return joined.withColumn("_check", check).where(F.col("_check").isNull()).select(
        *driving.columns, *other_cols
    )


def _fields(line):
    return F.split(F.trim(line), r"\s+")


def read_segment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Labelled segments from lines 'experiment subject activity start end'."""
    parts = _fields(F.col("value"))
    return spark.read.text(path).where(F.trim("value") != "").select(
        parts[0].cast("long").alias("experiment_id"),
        parts[1].cast("int").alias("subject_id"),
        parts[2].cast("int").alias("activity_id"),
        parts[3].cast("long").alias("start_sample"),
        parts[4].cast("long").alias("end_sample"),
    )


def read_activity_name_lines(spark: SparkSession, path: str) -> DataFrame:
    """Activity names from lines 'id NAME' (the name keeps its own padding)."""
    value = F.regexp_replace(F.col("value"), r"^\s+", "")
    return spark.read.text(path).where(F.trim("value") != "").select(
        F.regexp_extract(value, r"^(\d+)", 1).cast("int").alias("activity_id"),
        F.regexp_extract(value, r"^\d+ (.*)$", 1).alias("name"),
    )


def read_value_lines(spark: SparkSession, path: str, name: str, dtype: str = "int") -> DataFrame:
    """(line_no, name) from a file holding one value per line (labels, subjects)."""
    return scan_lines(spark, path).select("line_no", F.trim("value").cast(dtype).alias(name))


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, features array<double>) from lines of space-separated values."""
    values = F.transform(_fields(F.col("value")), lambda t: t.cast("double"))
    return scan_lines(spark, path).select("line_no", values.alias("features"))
