"""Stateful streaming monitors: thermistor temperatures and sound alerts per
device, and per-transfer receive accounting.

Device monitors keep, per device, the reads not yet cut into blocks (sorted by
seq; failed reads are kept as seq markers), the number of blocks emitted and,
for sound sensors, the running maximum and the end of the hold-off. The next
block of ten valid reads is final, and is emitted, as soon as every seq from the
last one consumed up to its tenth read has arrived, so that no read can still fall
inside it. No read is ever too late: blocks after a gap in the counter wait, however
long, until the missing reads land or the input ends. The state of a device with a
gap grows until then.

When the input ends, :func:`finish_device_stream` completes the output from the
landed input with the batch jobs, appending exactly the blocks the stream had not
emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldlab.functions.thermistor import divider_resistance, thermistor_celsius
from fieldlab.operators.blocks import devices_of_kind
from fieldlab.sources.tables import SCHEMAS, read_table
from fieldlab.streaming.ingest import start_with_partitions, write_batch

BLOCK_SIZE = 10
HOLDOFF_MS = 3000
FIRST_SEQ = 1

_DEVICE_STATE = T.StructType(
    [
        T.StructField("next_block", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        # The waiting reads in order of seq, as 64-bit numbers.
        T.StructField("seqs", T.BinaryType()),
        T.StructField("ts_us", T.BinaryType()),
        T.StructField("levels", T.BinaryType()),
        T.StructField("maximum", T.DoubleType()),
        T.StructField("hold_until_us", T.LongType()),
    ]
)

_BLOCK_OUT = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("mean_level", T.DoubleType()),
    ]
)


def _device_step(n: int, mode: str, floor: float, holdoff_us: int):
    """The per-device state update: merge new reads, cut final blocks, and for
    ``mode='alerts'`` walk them through the hold-off rule."""

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        device = int(key[0])
        if state.exists:
            next_block, last_seq, *waiting, maximum, hold_until = state.get
        else:
            next_block, last_seq, waiting, maximum, hold_until = 1, FIRST_SEQ - 1, [b"", b"", b""], floor, None
        parts = [[np.frombuffer(w, kind) for w, kind in zip(waiting, (np.int64, np.int64, np.float64))]]
        parts += [[pdf[c].to_numpy() for c in ("seq", "ts_us", "level")] for pdf in batches]
        seq, ts, level = map(np.concatenate, zip(*parts))
        seq, first = np.unique(seq, return_index=True)
        if next_block > 1:  # what is older was delivered before
            first, seq = first[seq > last_seq], seq[seq > last_seq]
        ts, level = ts[first], level[first]
        valid = np.flatnonzero(~np.isnan(level))
        valid = valid[: len(valid) // n * n].reshape(-1, n)
        tenth = valid[:, -1]
        # A block is final when every seq after the previous block's last
        # one up to its own tenth read is present, however late the reads
        # land; blocks become final in order, so each block is measured
        # from the block before it.
        final = np.diff(tenth, prepend=-1) == np.diff(seq[tenth], prepend=last_seq)
        count = len(final) if final.all() else int(np.argmin(final))
        out = pd.DataFrame({
            "device_id": device, "block_no": next_block + np.arange(count), "ts_us": ts[tenth[:count]], "mean_level": level[valid[:count]].mean(axis=1),
        })
        if count:
            last_seq, next_block, left = int(seq[tenth[count - 1]]), next_block + count, int(tenth[count - 1]) + 1
            seq, ts, level = seq[left:], ts[left:], level[left:]
        if mode == "alerts":
            alerts = []
            block_ts, means = out["ts_us"].to_numpy(), out["mean_level"].to_numpy()
            for low in range(0, count, 1024):
                # The maximum never falls, so few later blocks are looked at one by one.
                for i in low + np.flatnonzero(means[low : low + 1024] > maximum):
                    if means[i] > maximum and (hold_until is None or block_ts[i] >= hold_until):
                        alerts.append(i)
                        maximum, hold_until = float(means[i]), int(block_ts[i]) + holdoff_us
            out = out.iloc[alerts]
        state.update((next_block, last_seq, seq.tobytes(), ts.tobytes(), level.tobytes(), float(maximum), hold_until))
        yield out

    return step


def _valid_reads_stream(spark: SparkSession, source_dir: str, data_dir: str, kind: str,
                        files_per_batch: int) -> DataFrame:
    reads = (
        spark.readStream.schema(SCHEMAS["sensor_reads"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    devices = devices_of_kind(read_table(spark, data_dir, "devices"), kind)
    # Failed reads stay in the stream (level NaN) as markers of their seq.
    return (
        reads.join(devices, "device_id", "left_semi")
        .select("device_id", "seq", F.unix_micros("ts").alias("ts_us"),
                F.coalesce(F.col("level").cast("double"), F.lit(float("nan"))).alias("level"))
    )


def start_device_stream(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    mode: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the thermistor (``mode='blocks'``) or sound (``mode='alerts'``)
    monitor; blocks or alerts are appended to ``out_dir`` as Parquet."""
    kind = "thermistor" if mode == "blocks" else "sound"
    reads = _valid_reads_stream(spark, source_dir, data_dir, kind, files_per_batch)
    emitted = reads.groupBy("device_id").applyInPandasWithState(
        _device_step(BLOCK_SIZE, mode, 0.0, HOLDOFF_MS * 1000),
        outputStructType=_BLOCK_OUT,
        stateStructType=_DEVICE_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    rows = emitted.select("device_id", "block_no", F.timestamp_micros("ts_us").alias("ts"), "mean_level")
    if mode == "blocks":
        rows = with_stream_temperature(rows)
    writer = rows.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_partitions(spark, writer, state_partitions)


def with_stream_temperature(blocks: DataFrame) -> DataFrame:
    """Resistance and Celsius columns of block means, as in the batch job."""
    ohms = divider_resistance(F.col("mean_level"))
    return blocks.select(
        "device_id", "block_no", "ts", "mean_level", ohms.alias("resistance_ohms"),
        (ohms / F.lit(1000.0)).alias("resistance_kohms"), thermistor_celsius(ohms).alias("celsius"),
    )


def finish_device_stream(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                         flush_dir: str, mode: str) -> DataFrame:
    """At the end of input, write the blocks (or alerts) the stream still held to
    ``flush_dir`` and return the stream's output together with them.

    The remainder is computed by the batch job over all landed reads; the stream
    emits a device's blocks in order, so its output is a prefix of the batch
    result per device and the remainder is what follows the last emitted block.
    The stream's own folder is a file sink with a commit log, so the remainder
    goes to a folder of its own.
    """
    from fieldlab.operators.blocks import block_average, peaks_with_holdoff

    reads = spark.read.schema(SCHEMAS["sensor_reads"]).parquet(source_dir)
    kind = "thermistor" if mode == "blocks" else "sound"
    devices = devices_of_kind(read_table(spark, data_dir, "devices"), kind)
    blocks = block_average(reads.join(devices, "device_id", "left_semi"), BLOCK_SIZE)
    if mode == "blocks":
        complete = with_stream_temperature(blocks.drop("first_seq", "last_seq"))
    else:
        complete = peaks_with_holdoff(blocks, 0.0, HOLDOFF_MS)
    emitted = spark.read.parquet(out_dir)
    last = emitted.groupBy("device_id").agg(F.max("block_no").alias("_last"))
    rest = complete.join(last, "device_id", "left").where(
        F.col("_last").isNull() | (F.col("block_no") > F.col("_last"))
    ).drop("_last")
    rest.write.parquet(flush_dir)
    return spark.read.parquet(out_dir).unionByName(spark.read.parquet(flush_dir))


# ---- frame monitor -----------------------------------------------------------

_TRANSFER_STATE = T.StructType(
    [
        T.StructField("expected", T.LongType()),
        T.StructField("last_arrival", T.LongType()),
        T.StructField("frames_read", T.LongType()),
        T.StructField("breaks", T.LongType()),
        T.StructField("bytes_received", T.LongType()),
        T.StructField("finished", T.BooleanType()),
    ]
)

_MONITOR_OUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("transfer_id", T.LongType()),
        T.StructField("total_frames", T.LongType()),
        T.StructField("frames_read", T.LongType()),
        T.StructField("breaks", T.LongType()),
        T.StructField("bytes_received", T.LongType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("break_no", T.LongType()),
        T.StructField("arrival_no", T.LongType()),
        T.StructField("expected_id", T.LongType()),
        T.StructField("received_id", T.LongType()),
    ]
)


def _transfer_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Replay a transfer's new frames in arrival order: accept the expected id,
    log any other id as a break, and stop once the expected id passes the total."""
    transfer = int(key[0])
    parts = [p for p in batches if len(p)]
    frames = pd.concat(parts).sort_values("arrival_no") if parts else None
    total = int(frames["total_frames"].iloc[0]) if frames is not None else 0
    if state.exists:
        expected, last_arrival, read, breaks, nbytes, finished = state.get
    else:
        expected, last_arrival, read, breaks, nbytes, finished = 1, 0, 0, 0, 0, total <= 0
    rows = []
    if frames is not None and not finished:
        frames = frames[frames["arrival_no"] > last_arrival].drop_duplicates("arrival_no")
        ids = frames["frame_id"].to_numpy()
        last = np.flatnonzero(ids >= total)[:1]
        finished = len(last) > 0
        if finished:  # nothing is read after the frame that reaches the total
            frames, ids = frames[: last[0] + 1], ids[: last[0] + 1]
        if len(ids):
            wanted = np.concatenate([[expected], ids[:-1] + 1])
            wrong = np.flatnonzero(ids != wanted)
            arrivals = frames["arrival_no"].to_numpy()
            rows = [
                ("break", transfer, total, None, None, None, None, breaks + k, int(arrivals[i]), int(wanted[i]), int(ids[i]))
                for k, i in enumerate(wrong, 1)
            ]
            read, breaks = read + len(ids), breaks + len(wrong)
            nbytes += int(frames["length"].to_numpy()[ids == wanted].sum())
            expected, last_arrival = int(ids[-1]) + 1, int(arrivals[-1])
    state.update((expected, last_arrival, read, breaks, nbytes, finished))
    rows.append(("summary", transfer, total, read, breaks, nbytes, finished, None, None, None, None))
    yield pd.DataFrame(rows, columns=[f.name for f in _MONITOR_OUT.fields])


def start_frame_monitor(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the per-transfer receive accounting. Each batch writes the updated
    summaries of the transfers it touched to ``out_dir/summaries`` and the new
    breaks to ``out_dir/breaks``."""
    frames = (
        spark.readStream.schema(SCHEMAS["udp_frames"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select("transfer_id", "arrival_no", "frame_id", "length")
    )
    manifest = read_table(spark, data_dir, "transfer_manifest").select("transfer_id", "total_frames")
    updates = frames.join(manifest, "transfer_id").groupBy("transfer_id").applyInPandasWithState(
        _transfer_step,
        outputStructType=_MONITOR_OUT,
        stateStructType=_TRANSFER_STATE,
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch(batch.where(F.col("kind") == "summary").select(
            "transfer_id", "total_frames", "frames_read", "breaks", "bytes_received", "finished"
        ), f"{out_dir}/summaries", batch_id)
        write_batch(batch.where(F.col("kind") == "break").select(
            "transfer_id", "break_no", "arrival_no", "expected_id", "received_id"
        ), f"{out_dir}/breaks", batch_id)
        batch.unpersist()

    writer = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).outputMode(
        "update"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_partitions(spark, writer, state_partitions)


def frame_monitor_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The latest summary of every listed transfer (transfers without frames
    read nothing and are finished only when empty)."""
    manifest = read_table(spark, data_dir, "transfer_manifest").select("transfer_id", "total_frames")
    try:
        summaries = spark.read.parquet(f"{out_dir}/summaries")
        latest = summaries.groupBy("transfer_id").agg(
            F.max_by(F.struct("frames_read", "breaks", "bytes_received", "finished"), "batch_id").alias("s")
        ).select("transfer_id", "s.*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = spark.createDataFrame(
            [], "transfer_id bigint, frames_read bigint, breaks bigint, bytes_received bigint, finished boolean"
        )
    zero = F.lit(0).cast("long")
    return manifest.join(latest, "transfer_id", "left").select(
        "transfer_id", "total_frames",
        F.coalesce("frames_read", zero).alias("frames_read"),
        F.coalesce("breaks", zero).alias("breaks"),
        F.coalesce("bytes_received", zero).alias("bytes_received"),
        F.coalesce("finished", F.col("total_frames") <= 0).alias("finished"),
    )
