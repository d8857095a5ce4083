"""Categorical encodings and repeatable splits as DataFrame operations.

Category indexes are computed with one aggregate over a long (column, value)
table, so all text columns are counted in a single pass; indicator vectors are
built with array functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlab.functions.text import stripped


def long_categories(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """(id, column_name, column_order, category) for each listed text column,
    values trimmed, NULL kept."""
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        df.select(id_col, *[stripped(F.col(c)).alias(c) for c in columns])
        .unpivot(id_col, list(columns), "column_name", "category")
        .withColumn("column_order", order[F.col("column_name")])
    )


def category_index(long: DataFrame) -> DataFrame:
    """Per column, index values by falling count from 0, ties by value in code
    point order; NULL gets no index. Adds each column's number of values ``k``."""
    counts = (
        long.where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    by_count = Window.partitionBy("column_name").orderBy(F.col("value_count").desc(), F.col("category"))
    per_column = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "category",
        "value_count",
        (F.row_number().over(by_count) - 1).cast("double").alias("category_index"),
        F.count(F.lit(1)).over(per_column).alias("k"),
    )


def indicator(index: Column, width: Column) -> Column:
    """Indicator array of ``width`` elements with 1.0 at ``index`` (0-based); an
    index equal to ``width`` (the dropped last category) gives all zeros."""
    return F.transform(
        F.array_repeat(F.lit(0.0), width.cast("int")),
        lambda _, i: F.when(i == index.cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def full_width_indicator(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """(id, ``<column>_index``, ``<column>_vector``) of each row: its category's index as in
    :func:`category_index`, and an indicator with an element for every category, the last
    one included. Both are NULL where the value is."""
    long = long_categories(df, id_col, [column])
    index = category_index(long).select("category", "category_index", "k")
    return long.join(index, "category", "left").select(
        id_col,
        F.col("category_index").alias(f"{column}_index"),
        F.when(F.col("category_index").isNotNull(), indicator(F.col("category_index"), F.col("k"))).alias(f"{column}_vector"),
    )


def one_hot_long(long: DataFrame, index: DataFrame) -> DataFrame:
    """Each (id, column) with its category index and drop-last indicator vector.
    A NULL or unindexed value gets NULL for both; ``k`` is always filled."""
    widths = index.groupBy("column_name").agg(F.max("k").alias("k"))
    joined = long.join(index.select("column_name", "category", "category_index"),
                       ["column_name", "category"], "left").join(widths, "column_name", "left")
    k = F.coalesce(F.col("k"), F.lit(0))
    return joined.withColumn(
        "indicator",
        F.when(F.col("category_index").isNotNull(), indicator(F.col("category_index"), k - 1)),
    ).withColumn("k", k)


def hash_fraction(seed: int, key: Column) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>'); the same
    key and seed give the same number on any run, partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_split(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2),
               names: Sequence[str] = ("train", "test"), seed: int = 1234,
               out: str = "split") -> DataFrame:
    """Assign each row to a named split with the given weights, from its key alone."""
    total = float(sum(weights))
    u = hash_fraction(seed, F.col(key))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn(out, label)


def hash_fold(key: Column, folds: int, seed: int) -> Column:
    """A fold number in 0..folds-1 from the key alone."""
    return F.floor(hash_fraction(seed, key) * F.lit(folds)).cast("int")
