"""Table profiling: counts per key, means, summary statistics, cross-tabulation
and bottom-k listings, each a single aggregate that Spark combines map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlab.functions.text import stripped


def trimmed(col: str) -> Column:
    """The column with leading and trailing spaces removed, NULL kept."""
    return stripped(F.col(col))


def group_count(df: DataFrame, key: Column, name: str, out: str = "record_count") -> DataFrame:
    """Rows per key value; NULL forms its own group."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(out))


def group_count_nonnull(df: DataFrame, key: Column, name: str, out: str) -> DataFrame:
    """Non-NULL key values per key value, so the NULL group reports 0."""
    return df.groupBy(key.alias(name)).agg(F.count(key).alias(out))


def group_mean(df: DataFrame, key: Column, name: str, value: str, out: str) -> DataFrame:
    """Mean of the non-NULL ``value`` per key, with the group's row count."""
    return df.groupBy(key.alias(name)).agg(
        F.avg(F.col(value).cast("double")).alias(out), F.count(F.lit(1)).alias("record_count")
    )


def ascending_by_count(df: DataFrame, count: str, key: str) -> DataFrame:
    """Order by count ascending, then key ascending with NULL first."""
    return df.orderBy(F.col(count).asc(), F.col(key).asc_nulls_first())


def bottom_k(df: DataFrame, count: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the smallest counts (ties by key), ranked from 1."""
    first = df.orderBy(F.col(count).asc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(count).asc(), F.col(key).asc())
    return first.select(F.row_number().over(order).cast("int").alias(rank), key, count)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: non-NULL count, mean, sample standard deviation, and
    min and max as text. Text columns get NULL mean and deviation and their
    least and greatest values in binary order."""
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        numeric = types[c] in ("bigint", "int", "smallint", "tinyint", "double", "float")
        value = F.col(c).cast("double") if numeric else None
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("value_count"),
                (F.avg(value) if numeric else F.lit(None).cast("double")).alias("mean"),
                (F.stddev_samp(value) if numeric else F.lit(None).cast("double")).alias("stddev"),
                F.min(c).cast("string").alias("min_value"),
                F.max(c).cast("string").alias("max_value"),
            ).alias(c)
        )
    one_row = df.agg(*aggs)
    stats = one_row.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("s"))
    return stats.select("s.*")


def crosstab_counts(
    df: DataFrame, row_key: Column, col_key: Column, values: Sequence[str], names: Sequence[str],
    row_name: str, other: str | None = None,
) -> DataFrame:
    """Pair counts as one row per ``row_key`` rendered as text ('null' for NULL)
    and one count column per listed value of ``col_key``; absent pairs are 0.
    With ``other`` set, a further column counts the remaining values."""
    aggs = [F.count_if(col_key == F.lit(v)).alias(n) for v, n in zip(values, names)]
    if other:
        aggs.append(
            F.count_if(col_key.isNull() | ~col_key.isin(*values)).alias(other)
        )
    key = F.coalesce(row_key.cast(T.StringType()), F.lit("null"))
    return df.groupBy(key.alias(row_name)).agg(*aggs).orderBy(row_name)
