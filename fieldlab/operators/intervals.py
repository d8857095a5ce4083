"""Labelled intervals over inertial recordings: which segment holds a sample, and
the fixed-size, half-overlapping windows cut from each segment.

Matching samples to segments is a range condition. Joining on the experiment
alone would compare every sample of a recording with every segment of it, so
both sides are keyed by ``sample_no div bucket`` as well: a segment is listed
once per bucket it touches, and each sample meets only the few segments of its
own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AXES = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"]
SEGMENT_BUCKET = 4096
WINDOW_SIZE = 128
WINDOW_HOP = 64


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (experiment_id, sample_no); repeated samples count once."""
    return samples.dropDuplicates(["experiment_id", "sample_no"])


def distinct_segments(segments: DataFrame) -> DataFrame:
    """One row per (experiment_id, start_sample); repeated lines count once."""
    return segments.dropDuplicates(["experiment_id", "start_sample"])


def _bucket(col: str, bucket: int):
    return F.floor(F.col(col) / F.lit(bucket)).cast("long")


def label_samples(samples: DataFrame, segments: DataFrame, bucket: int = SEGMENT_BUCKET,
                  distinct: bool = True) -> DataFrame:
    """Samples inside a segment of their experiment (bounds inclusive) with the
    segment's subject, activity and bounds; samples in gaps are dropped. With
    ``distinct=False`` repeated samples are kept, for callers that drop them
    later inside a smaller group."""
    segs = distinct_segments(segments).withColumn(
        "_b", F.explode(F.sequence(_bucket("start_sample", bucket), _bucket("end_sample", bucket)))
    )
    samp = (distinct_samples(samples) if distinct else samples).withColumn("_b", _bucket("sample_no", bucket))
    return (
        samp.join(segs, ["experiment_id", "_b"])
        .where(F.col("sample_no").between(F.col("start_sample"), F.col("end_sample")))
        .drop("_b")
    )


def window_count(length, size: int = WINDOW_SIZE, hop: int = WINDOW_HOP):
    """Full windows of ``size`` with step ``hop`` that fit in ``length`` samples."""
    return F.when(length >= size, F.floor((length - size) / F.lit(hop)).cast("int") + 1).otherwise(
        F.lit(0)
    )


def segment_windows(
    samples: DataFrame,
    segments: DataFrame,
    size: int = WINDOW_SIZE,
    hop: int = WINDOW_HOP,
    bucket: int = SEGMENT_BUCKET,
    columns: Sequence[str] = AXES,
) -> DataFrame:
    """One row per full window of every segment with an array of ``size``
    values per signal column (the six axes by default) in sample order; a
    missing sample or NULL value is a NULL element.

    Each labelled sample is sent to the (at most ``ceil(size / hop)``) windows
    that contain it, and a window's arrays are gathered from its own bounded
    group of rows. Repeated samples (exact copies) are dropped inside those
    groups, so the samples are shuffled only once.
    """
    labelled = label_samples(samples, segments, bucket, distinct=False)
    offset = F.col("sample_no") - F.col("start_sample")
    n = window_count(F.col("end_sample") - F.col("start_sample") + 1, size, hop)
    first = F.greatest(F.floor((offset - F.lit(size)) / F.lit(hop)).cast("int") + 1, F.lit(0))
    last = F.least(F.floor(offset / F.lit(hop)).cast("int"), n - 1)
    placed = (
        labelled.withColumn("_first", first)
        .withColumn("_last", last)
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("window_no", F.explode(F.sequence("_first", "_last")))
        .withColumn("window_start", F.col("start_sample") + F.col("window_no") * F.lit(hop))
    )
    gathered = placed.groupBy("experiment_id", "window_start").agg(
        F.sort_array(
            F.collect_set(
                F.struct(
                    (F.col("sample_no") - F.col("window_start")).cast("int").alias("_pos"),
                    *columns,
                )
            )
        ).alias("_rows")
    )
    windows = (
        distinct_segments(segments)
        .withColumn("_n", window_count(F.col("end_sample") - F.col("start_sample") + 1, size, hop))
        .where(F.col("_n") > 0)
        .withColumn("window_no", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("window_start", F.col("start_sample") + F.col("window_no") * F.lit(hop))
    )
    positions = F.sequence(F.lit(0), F.lit(size - 1))
    by_position = F.map_from_entries(F.transform("_rows", lambda r: F.struct(r["_pos"], r)))
    complete = F.size("_rows") == size

    def axis_array(axis: str):
        # A complete window is its sorted rows; a window with missing samples
        # places each row at its position (map lookups, taken only then).
        return (
            F.when(complete, F.transform("_rows", lambda r: r[axis]))
            .otherwise(F.transform(positions, lambda i: by_position[i][axis]))
            .alias(axis)
        )

    arrays = [axis_array(a) for a in columns]
    return windows.join(gathered, ["experiment_id", "window_start"], "left").select(
        "experiment_id",
        "window_start",
        (F.col("window_start") + F.lit(size - 1)).alias("window_end"),
        F.col("window_no").cast("int").alias("window_no"),
        "subject_id",
        "activity_id",
        *arrays,
    )


def recording_windows(samples: DataFrame, columns: Sequence[str] = AXES, size: int = WINDOW_SIZE, hop: int = WINDOW_HOP) -> DataFrame:
    """Windows throughout whole recordings: from each experiment's first sample number on,
    one every ``hop`` numbers, if all its ``size`` samples have a row. Each has an array of
    its values per column, where a NULL value is a NULL element; repeated samples count
    once."""
    first = samples.groupBy("experiment_id").agg(F.min("sample_no").alias("_first"))
    last_window = F.floor((F.col("sample_no") - F.col("_first")) / F.lit(hop))
    earliest = F.greatest(last_window - (-(-size // hop) - 1), F.lit(0))
    placed = (
        samples.join(first, "experiment_id")
        .withColumn("_window", F.explode(F.sequence(earliest, last_window)))
        .withColumn("window_start", F.col("_first") + F.col("_window") * hop)
        .where(F.col("sample_no") < F.col("window_start") + size)
    )
    rows = placed.groupBy("experiment_id", "window_start").agg(F.sort_array(F.collect_set(F.struct("sample_no", *columns))).alias("_rows"))
    return rows.where(F.size("_rows") == size).select(
        "experiment_id", "window_start", (F.col("window_start") + size - 1).alias("window_end"), *(F.col("_rows")[c].alias(c) for c in columns)
    )
