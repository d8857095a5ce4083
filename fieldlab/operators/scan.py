"""Ordered scans per key that stay parallel when one key holds most of the rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task.
When one device, transfer or recording carries a third of a table, that task
becomes the whole job. The helpers here split each key into ranges of its order
column (``order div width``), summarise each range with an aggregate that Spark
combines map-side, carry the summary of earlier ranges forward over the small
table of ranges, and finish inside each range with a bounded window.

Order values must be unique within a key (deduplicate first) and integral, so
that a range holds at most ``width`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16
_B = "_range"


def _with_range(df: DataFrame, order: str, width: int) -> DataFrame:
    if _B in df.columns:
        return df
    return df.withColumn(_B, F.floor(F.col(order) / F.lit(width)).cast("long"))


def ranged_distinct(df: DataFrame, keys: Sequence[str], order: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (keys, order), hash-partitioned by (keys, range of order).

    The scans below partition by the same columns, so deduplicating here costs
    the only full shuffle of the rows: the range summaries, the join with the
    carried values and the per-range windows all reuse this partitioning.
    """
    keys = list(keys)
    ranged = _with_range(df, order, width).repartition(*keys, _B)
    return ranged.dropDuplicates([*keys, _B, order])


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "position",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key by ``order``."""
    keys = list(keys)
    ranged = _with_range(df, order, width)
    counts = ranged.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, _B).orderBy(order)
    return (
        ranged.join(offsets, [*keys, _B])
        .withColumn(out, F.col("_off") + F.row_number().over(inside))
        .drop(_B, "_off")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefix: str = "prev_",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``cols``: the values of the row
    with the next smaller ``order`` in the same key, NULL on the key's first row."""
    keys = list(keys)
    carried = [order, *[c for c in cols if c != order]]
    ranged = _with_range(df, order, width)
    last = ranged.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*carried), F.col(order)).alias("_last")
    )
    by_range = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(by_range).alias("_carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(order)
    first = F.row_number().over(inside) == 1
    out = ranged.join(carry, [*keys, _B])
    for c in carried:
        out = out.withColumn(
            prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.lag(c).over(inside))
        )
    return out.drop(_B, "_carry")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefix: str = "next_",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``cols``: the values of the row
    with the next larger ``order`` in the same key, NULL on the key's last row."""
    keys = list(keys)
    carried = [order, *[c for c in cols if c != order]]
    ranged = _with_range(df, order, width)
    first = ranged.groupBy(*keys, _B).agg(
        F.min_by(F.struct(*carried), F.col(order)).alias("_first")
    )
    by_range = Window.partitionBy(*keys).orderBy(_B)
    carry = first.select(*keys, _B, F.lead("_first").over(by_range).alias("_carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(F.col(order).desc())
    last = F.row_number().over(inside) == 1
    ahead = Window.partitionBy(*keys, _B).orderBy(order)
    out = ranged.join(carry, [*keys, _B])
    for c in carried:
        out = out.withColumn(
            prefix + c, F.when(last, F.col("_carry")[c]).otherwise(F.lead(c).over(ahead))
        )
    return out.drop(_B, "_carry")


def with_running_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    how: str,
    out: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: the running ``how`` ('max' or 'sum') of ``value`` over all
    earlier rows of the key (exclusive), NULL when there are none."""
    keys = list(keys)
    agg = {"max": F.max, "sum": F.sum}[how]
    ranged = _with_range(df, order, width)
    per_range = ranged.groupBy(*keys, _B).agg(agg(value).alias("_r"))
    before_ranges = Window.partitionBy(*keys).orderBy(_B).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_range.select(*keys, _B, agg("_r").over(before_ranges).alias("_carry"))
    before_rows = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inside: Column = agg(value).over(before_rows)
    if how == "max":
        combined = F.greatest(F.col("_carry"), inside)
    else:
        combined = F.when(
            F.col("_carry").isNull() & inside.isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(inside, F.lit(0)))
    return ranged.join(carry, [*keys, _B]).withColumn(out, combined).drop(_B, "_carry")


def explode_id_range(
    df: DataFrame,
    keys: Sequence[str],
    first: Column,
    last: Column,
    out: str,
    chunk: int = DEFAULT_WIDTH,
) -> DataFrame:
    """One row per integer ``first..last`` (inclusive) for every input row.

    Long ranges are first cut into chunks of ``chunk`` ids and spread across tasks,
    so one very long range does not expand inside a single task.
    """
    with_chunks = df.withColumn("_lo", first).withColumn("_hi", last).where(
        F.col("_lo") <= F.col("_hi")
    )
    chunks = with_chunks.withColumn(
        "_c",
        F.explode(
            F.sequence(
                F.floor(F.col("_lo") / F.lit(chunk)).cast("long"),
                F.floor(F.col("_hi") / F.lit(chunk)).cast("long"),
            )
        ),
    ).repartition(*keys, "_c")
    lo = F.greatest(F.col("_lo"), F.col("_c") * F.lit(chunk))
    hi = F.least(F.col("_hi"), F.col("_c") * F.lit(chunk) + F.lit(chunk - 1))
    return chunks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_lo", "_hi", "_c")
