"""Deliver whole files while their frames land.

Original and resent frames are two streams that feed one state per transfer: a bit for
each frame id that has arrived, and what is needed for the file's summary. Payloads stay
where they landed. When a transfer's last missing frame arrives, its file is put together
from the landed frames and written, once.

Frames are taken to land in the order in which they arrived. Every trigger reads all that
has landed on both sides, so that neither side gets ahead of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldlab.operators.frames import announced, merge_retransmits, missing_frames, reassemble
from fieldlab.sources.tables import SCHEMAS, read_table
from fieldlab.streaming.ingest import start_with_partitions, write_batch

STATE = "arrived binary, missing long, file_bytes long, resent_used long"
DELIVERED = "transfer_id long, total_frames long, file_bytes long, resent_used long, completed_by long"


def _deliver(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Mark a transfer's new frames as arrived; give its summary once none is missing."""
    frames = pd.concat(batches).sort_values(["arrival_no", "resent"], kind="stable").drop_duplicates("frame_id")
    total = int(frames["total_frames"].iloc[0])
    packed, missing, file_bytes, resent_used = state.get if state.exists else (bytes(-(-total // 8)), total, 0, 0)
    if not missing:
        return
    arrived = np.unpackbits(np.frombuffer(packed, np.uint8), count=total).astype(bool)
    new = frames[~arrived[frames["frame_id"].to_numpy() - 1]]
    arrived[new["frame_id"].to_numpy() - 1] = True
    missing, file_bytes, resent_used = missing - len(new), file_bytes + int(new["size"].sum()), resent_used + int(new["resent"].sum())
    state.update((np.packbits(arrived).tobytes() if missing else b"", missing, file_bytes, resent_used))
    if not missing:
        yield pd.DataFrame([(key[0], total, file_bytes, resent_used, new["arrival_no"].iloc[-1])], columns=[c.split()[0] for c in DELIVERED.split(", ")])


def landed_frames(spark: SparkSession, frames_dir: str, resent_dir: str) -> tuple[DataFrame, DataFrame]:
    """All original and all resent frames that have landed."""
    return spark.read.schema(SCHEMAS["udp_frames"]).parquet(frames_dir), spark.read.schema(SCHEMAS["resent_frames"]).parquet(resent_dir)


def start_file_delivery(
    spark: SparkSession,
    frames_dir: str,
    resent_dir: str,
    data_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deliver the files of ``transfer_manifest`` in ``data_dir`` as their frames land.

    Each batch writes the summaries of the files it completes to ``out_dir/deliveries`` and
    their bytes, in chunks, to ``out_dir/files``. A batch that is repeated after a failure
    replaces what it wrote, so every file is delivered once.
    """
    manifest = announced(read_table(spark, data_dir, "transfer_manifest"))

    def landing(table: str, folder: str, resent: int) -> DataFrame:
        size = F.least("length", F.octet_length("payload").cast("long"))
        return spark.readStream.schema(SCHEMAS[table]).parquet(folder).select("transfer_id", "arrival_no", "frame_id", size.alias("size"), F.lit(resent).alias("resent"))

    frames = landing("udp_frames", frames_dir, 0).union(landing("resent_frames", resent_dir, 1)).join(manifest, "transfer_id").where("frame_id between 1 and total_frames")
    delivered = frames.groupBy("transfer_id").applyInPandasWithState(_deliver, DELIVERED, STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            complete = manifest.join(batch.select("transfer_id"), "transfer_id", "left_semi")
            originals, resent = (t.join(batch.select("transfer_id"), "transfer_id", "left_semi") for t in landed_frames(spark, frames_dir, resent_dir))
            write_batch(reassemble(merge_retransmits(originals, resent, complete), complete), f"{out_dir}/files", batch_id)
        write_batch(batch, f"{out_dir}/deliveries", batch_id)
        batch.unpersist()

    writer = delivered.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_partitions(spark, writer, state_partitions)


def delivered_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One row per delivered file, with its name."""
    schema = f"{DELIVERED}, batch_id int"
    names = read_table(spark, data_dir, "transfer_manifest").select("transfer_id", "file_name")
    return spark.read.schema(schema).parquet(f"{out_dir}/deliveries").join(names, "transfer_id").select(
        "transfer_id", "file_name", "total_frames", "file_bytes", "resent_used", "completed_by"
    )


def write_frames_to_request(spark: SparkSession, frames_dir: str, resent_dir: str, data_dir: str, request_dir: str) -> None:
    """Write, to a new folder, the frame ids that undelivered files still lack."""
    originals, resent = (t.select("transfer_id", "frame_id") for t in landed_frames(spark, frames_dir, resent_dir))
    missing_frames(originals.union(resent), read_table(spark, data_dir, "transfer_manifest")).write.parquet(request_dir)
