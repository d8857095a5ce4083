"""Receiver accounting for files sent as numbered datagrams.

A receiver reads frames in arrival order expecting ids 1, 2, 3 ... A frame with
the expected id is accepted; any other id is a sequence break that logs the
expected id and is discarded. Either way the next expected id is the frame's id
plus one, and reading stops after the first frame whose id reaches the announced
total. These operators replay that rule over whole frame logs, list the frames
to request again, merge resent frames and rebuild complete files in chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlab.operators.scan import (
    DEFAULT_WIDTH,
    explode_id_range,
    ranged_distinct,
    with_position,
    with_previous,
)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (transfer_id, arrival_no); a repeated row counts once."""
    return frames.dropDuplicates(["transfer_id", "arrival_no"])


def announced(manifest: DataFrame) -> DataFrame:
    """Listed transfers with a positive announced frame count."""
    return manifest.where(F.col("total_frames") > 0).select("transfer_id", "total_frames")


def replay(frames: DataFrame, manifest: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The frames a receiver reads, with the id it expected and whether it accepted
    them. Frames of unlisted or empty transfers are not read."""
    listed = ranged_distinct(
        frames.select("transfer_id", "arrival_no", "frame_id", "length").join(announced(manifest), "transfer_id"),
        ["transfer_id"], "arrival_no", width,
    )
    stepped = with_previous(listed, ["transfer_id"], "arrival_no", ["frame_id"], width=width)
    stops = (
        listed.where(F.col("frame_id") >= F.col("total_frames"))
        .groupBy("transfer_id")
        .agg(F.min("arrival_no").alias("_stop"))
    )
    expected = F.coalesce(F.col("prev_frame_id") + 1, F.lit(1).cast("long"))
    return (
        stepped.drop("_range").join(stops, "transfer_id", "left")
        .where(F.col("_stop").isNull() | (F.col("arrival_no") <= F.col("_stop")))
        .select(
            "transfer_id", "arrival_no", "frame_id", "length", "total_frames",
            expected.alias("expected_id"),
            (F.col("frame_id") == expected).alias("accepted"),
        )
    )


def breaks_of(replayed: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every break in frames from :func:`replay`, numbered per transfer in arrival order."""
    breaks = replayed.where(~F.col("accepted"))
    return with_position(breaks, ["transfer_id"], "arrival_no", "break_no", width).select(
        "transfer_id", "break_no", "arrival_no", "expected_id",
        F.col("frame_id").alias("received_id"),
    )


def sequence_breaks(frames: DataFrame, manifest: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every break the receiver logs, numbered per transfer in arrival order."""
    return breaks_of(replay(frames, manifest, width), width)


def expected_ids(manifest: DataFrame) -> DataFrame:
    """(transfer_id, frame_id) for every id 1..total_frames of announced transfers."""
    return explode_id_range(
        announced(manifest), ["transfer_id"], F.lit(1).cast("long"), F.col("total_frames"), "frame_id"
    ).select("transfer_id", "frame_id")


def missing_frames(frames: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ids in 1..total_frames that appear in no frame of the transfer."""
    present = frames.select("transfer_id", "frame_id")
    return expected_ids(manifest).join(present, ["transfer_id", "frame_id"], "left_anti")


def transfer_report(frames: DataFrame, manifest: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per listed transfer: frames read, breaks, accepted bytes, missing ids, status."""
    return report_of(replay(frames, manifest, width), missing_frames(frames, manifest), manifest)


def report_of(replayed: DataFrame, missing_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """The report of frames from :func:`replay` and ids from :func:`missing_frames`."""
    read = replayed.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("frames_read"),
        F.count_if(~F.col("accepted")).alias("breaks"),
        F.sum(F.when(F.col("accepted"), F.col("length")).otherwise(F.lit(0))).alias("bytes_received"),
    )
    missing = missing_ids.groupBy("transfer_id").agg(F.count(F.lit(1)).alias("missing_count"))
    zero = F.lit(0).cast("long")
    report = (
        manifest.select("transfer_id", "total_frames")
        .join(read, "transfer_id", "left")
        .join(missing, "transfer_id", "left")
    )
    missing_count = F.coalesce(F.col("missing_count"), zero)
    return report.select(
        "transfer_id",
        "total_frames",
        F.coalesce("frames_read", zero).alias("frames_read"),
        F.coalesce("breaks", zero).alias("breaks"),
        F.coalesce("bytes_received", zero).alias("bytes_received"),
        missing_count.alias("missing_count"),
        F.when(F.col("total_frames") <= 0, "empty")
        .when(missing_count == 0, "complete")
        .otherwise("incomplete")
        .alias("status"),
    )


def merge_retransmits(frames: DataFrame, resent: DataFrame, manifest: DataFrame) -> DataFrame:
    """One copy per (transfer, frame id) from the originals and the resent frames:
    the copy that arrived first. Ids outside 1..total_frames are ignored."""
    tagged = frames.withColumn("source", F.lit("original")).withColumn("_rank", F.lit(0)).unionByName(
        resent.withColumn("source", F.lit("resent")).withColumn("_rank", F.lit(1))
    )
    in_range = tagged.join(announced(manifest), "transfer_id").where(
        (F.col("frame_id") >= 1) & (F.col("frame_id") <= F.col("total_frames"))
    )
    kept = in_range.groupBy("transfer_id", "frame_id").agg(
        F.min_by(
            F.struct("arrival_no", "source", "length", "payload"),
            F.struct("arrival_no", "_rank"),
        ).alias("_k")
    )
    return kept.select(
        "transfer_id", "frame_id",
        F.col("_k.arrival_no").alias("arrival_no"),
        F.col("_k.source").alias("source"),
        F.col("_k.length").alias("length"),
        F.col("_k.payload").alias("payload"),
    )


def still_missing(frames: DataFrame, resent: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per announced transfer: ids missing before and after the resend."""
    before = missing_frames(frames, manifest)
    after = before.join(resent.select("transfer_id", "frame_id"), ["transfer_id", "frame_id"], "left_anti")
    counts_before = before.groupBy("transfer_id").agg(F.count(F.lit(1)).alias("_before"))
    lists_after = after.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("_after"),
        F.sort_array(F.collect_list("frame_id")).alias("_ids"),
    )
    zero = F.lit(0).cast("long")
    b = F.coalesce(F.col("_before"), zero)
    a = F.coalesce(F.col("_after"), zero)
    return (
        announced(manifest)
        .join(counts_before, "transfer_id", "left")
        .join(lists_after, "transfer_id", "left")
        .select(
            "transfer_id",
            b.alias("missing_before"),
            a.alias("missing_after"),
            (b - a).alias("recovered"),
            (a == 0).alias("complete"),
            F.coalesce(F.col("_ids"), F.array().cast("array<bigint>")).alias("still_missing"),
        )
    )


def reassemble(merged: DataFrame, manifest: DataFrame, frames_per_chunk: int = 64) -> DataFrame:
    """Bytes of each complete transfer, one row per chunk of ``frames_per_chunk``
    frames, so no single value holds a whole (possibly huge) file."""
    complete = (
        merged.groupBy("transfer_id")
        .agg(F.count(F.lit(1)).alias("_have"))
        .join(announced(manifest), "transfer_id")
        .where(F.col("_have") == F.col("total_frames"))
        .select("transfer_id")
    )
    parts = merged.join(complete, "transfer_id", "left_semi").select(
        "transfer_id",
        (F.floor((F.col("frame_id") - 1) / F.lit(frames_per_chunk)).cast("long") + 1).alias("chunk_no"),
        F.struct("frame_id", F.substring("payload", 1, F.col("length").cast("int")).alias("bytes")).alias("_p"),
    )
    chunks = parts.groupBy("transfer_id", "chunk_no").agg(F.array_sort(F.collect_list("_p")).alias("_ps"))
    content = F.aggregate(
        "_ps", F.lit(bytearray()).cast("binary"), lambda acc, p: F.concat(acc, p["bytes"])
    )
    return chunks.select(
        "transfer_id", "chunk_no", F.octet_length(content).cast("long").alias("chunk_bytes"),
        content.alias("content"),
    )


def validate_frames(frames: DataFrame, manifest: DataFrame) -> DataFrame:
    """Frames a receiver cannot use as they are, each with its first reason:
    unknown_transfer, out_of_range, repeat, padded or short."""
    # Only the payload's size is reported, so it is taken before any shuffle
    # and the payload bytes never move.
    f = distinct_frames(
        frames.select("transfer_id", "arrival_no", "frame_id", "length",
                      F.octet_length("payload").cast("long").alias("payload_bytes"))
    )
    first = f.groupBy("transfer_id", "frame_id").agg(F.min("arrival_no").alias("_first"))
    listed = manifest.select("transfer_id", "total_frames", F.lit(True).alias("_listed"))
    size = F.col("payload_bytes")
    reason = (
        F.when(F.col("_listed").isNull(), "unknown_transfer")
        .when((F.col("frame_id") < 1) | (F.col("frame_id") > F.col("total_frames")), "out_of_range")
        .when(F.col("arrival_no") > F.col("_first"), "repeat")
        .when(size > F.col("length"), "padded")
        .when(size < F.col("length"), "short")
    )
    return (
        f.join(listed, "transfer_id", "left")
        .join(first, ["transfer_id", "frame_id"])
        .select(
            "transfer_id", "arrival_no", "frame_id", "length", "payload_bytes", reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
