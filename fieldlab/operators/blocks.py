"""Count-based blocks of analog reads and the peak detectors that run over them.

The sensors average every run of ``n`` consecutive reads into one block value and
then convert it (thermistors) or compare it with the running maximum (sound
sensors). Here the runs are cut per device in ``seq`` order across the whole
table, with the skew-safe scans of :mod:`fieldlab.operators.scan`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlab.functions.text import stripped
from fieldlab.operators.scan import DEFAULT_WIDTH, ranged_distinct, with_position, with_running_before
from fieldlab.session import materialize

BLOCK_COLUMNS = ["device_id", "block_no", "first_seq", "last_seq", "ts", "mean_level"]


def devices_of_kind(devices: DataFrame, kind: str) -> DataFrame:
    """Device ids whose hand-typed kind, trimmed and case-folded, equals ``kind``."""
    return devices.where(F.lower(stripped(F.col("kind"))) == kind.lower()).select("device_id")


def block_average(reads: DataFrame, n: int = 10, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Mean level of each run of ``n`` consecutive valid reads per device.

    Valid reads are distinct (device_id, seq) rows with a non-NULL level. Reads
    1..n of a device (in seq order) form block 1, n+1..2n block 2, and so on; an
    incomplete final block is dropped. A block carries its first and last seq,
    the ts of its last read and the mean level as double.
    """
    valid = ranged_distinct(
        reads.where(F.col("level").isNotNull()).select("device_id", "seq", "ts", "level"),
        ["device_id"], "seq", width,
    )
    positioned = with_position(valid, ["device_id"], "seq", "_pos", width)
    blocks = positioned.withColumn(
        "block_no", F.floor((F.col("_pos") - 1) / F.lit(n)).cast("long") + 1
    )
    return (
        blocks.groupBy("device_id", "block_no")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max_by("ts", "seq").alias("ts"),
            F.avg(F.col("level").cast("double")).alias("mean_level"),
        )
        .where(F.col("_n") == n)
        .select(*BLOCK_COLUMNS)
    )


def record_peaks(blocks: DataFrame, floor: float = 0.0, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Blocks whose mean_level is above ``floor`` and above every earlier block of
    the same device. The maximum never resets; a tie with it is not a peak."""
    running = with_running_before(
        blocks, ["device_id"], "block_no", "mean_level", "max", "_before", width
    )
    return running.where(
        (F.col("mean_level") > F.lit(floor))
        & (F.col("_before").isNull() | (F.col("mean_level") > F.col("_before")))
    ).drop("_before")


def _holdoff_lower_bound(blocks: DataFrame, holdoff_us: int, bucket_us: int) -> DataFrame:
    """Add ``_low``: the minimum mean_level over blocks of the device whose ts lies
    in (ts - hold-off, ts]. Time is cut into buckets of ``bucket_us`` and blocks
    near a bucket's end are copied into the next bucket, so each window stays
    inside one bucket."""
    t = F.unix_micros("ts")
    with_bucket = blocks.withColumn("_t", t).withColumn(
        "_tb0", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long")
    )
    near_end = F.col("_t") > (F.col("_tb0") + 1) * F.lit(bucket_us) - F.lit(holdoff_us)
    copies = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = with_bucket.withColumn("_shift", F.explode(copies)).withColumn(
        "_tb", F.col("_tb0") + F.col("_shift")
    )
    frame = Window.partitionBy("device_id", "_tb").orderBy("_t").rangeBetween(-(holdoff_us - 1), 0)
    return (
        both.withColumn("_low", F.min("mean_level").over(frame))
        .where(F.col("_shift") == 0)
        .drop("_tb", "_tb0", "_shift")
    )


_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("_t", T.LongType()),
        T.StructField("mean_level", T.DoubleType()),
    ]
)


def _holdoff_walk(floor: float, holdoff_us: int):
    """Walk candidate blocks sorted by device and block_no, carrying the device's
    maximum and hold-off end from one Arrow batch to the next."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        device = None
        maximum = floor
        hold_until = None
        for pdf in batches:
            keep = []
            for i, (dev, t, level) in enumerate(
                zip(pdf["device_id"].tolist(), pdf["_t"].tolist(), pdf["mean_level"].tolist())
            ):
                if dev != device:
                    device, maximum, hold_until = dev, floor, None
                if hold_until is not None and t < hold_until:
                    continue
                if level > maximum:
                    keep.append(i)
                    maximum = level
                    hold_until = t + holdoff_us
            yield pdf.iloc[keep][["device_id", "block_no", "_t", "mean_level"]]

    return walk


def peaks_with_holdoff(
    blocks: DataFrame,
    floor: float = 0.0,
    holdoff_ms: int = 3000,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Alerts of a sensor that sleeps after each alert.

    In block order a device keeps a maximum that starts at ``floor``. A block
    earlier than the last alert's ts plus the hold-off is skipped and changes
    nothing; otherwise a block above the maximum alerts and becomes the maximum.

    This is a recurrence, so it is evaluated in two stages. First an exact filter
    keeps only blocks that could alert: after any block ``a`` the maximum is at
    least the smallest level seen in (ts_a - hold-off, ts_a] (either ``a`` itself
    was compared, or an alert inside that interval put it to sleep), so a block
    at or below the running maximum of those lower bounds can never alert. Those
    blocks cannot change the state either, so the walk over the survivors alone,
    per device in block order, yields exactly the alerts. The walk streams a
    sorted partition and keeps only the state of the current device.
    """
    holdoff_us = int(holdoff_ms) * 1000
    bucket_us = max(holdoff_us, 3_600_000_000)
    bounded = _holdoff_lower_bound(materialize(blocks), holdoff_us, bucket_us)
    bounded = with_running_before(bounded, ["device_id"], "block_no", "_low", "max", "_bound", width)
    candidates = bounded.where(
        (F.col("mean_level") > F.lit(floor))
        & (F.col("_bound").isNull() | (F.col("mean_level") > F.col("_bound")))
    ).select("device_id", "block_no", "_t", "mean_level")
    alerts = (
        candidates.repartition("device_id")
        .sortWithinPartitions("device_id", "block_no")
        .mapInPandas(_holdoff_walk(floor, holdoff_us), _ALERT_SCHEMA)
    )
    return alerts.select(
        "device_id", "block_no", F.timestamp_micros("_t").alias("ts"), "mean_level"
    )
