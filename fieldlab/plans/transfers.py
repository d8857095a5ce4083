"""File-transfer jobs over ``transfer_manifest``, ``udp_frames`` and
``resent_frames``: the receiver's replay, resend lists, merging of resent
frames, file reassembly, loss per host and frame validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.operators import frames as fr
from fieldlab.session import discard, materialize, scratch_dir, write_table
from fieldlab.sources.tables import read_table

FRAMES_PER_CHUNK = 64


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "udp_frames"), read_table(spark, data_dir, "transfer_manifest")


def transfer_receive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per requested file: frames read, breaks, bytes accepted, missing frames, status.

    The frames are replayed once. The report, the break log and the resend list are written
    to the folders ``report``, ``breaks`` and ``resend`` of ``out_dir``."""
    frames, manifest = _tables(spark, data_dir)
    out_dir = out_dir or scratch_dir(spark, "receive-report")
    replayed = materialize(fr.replay(frames, manifest), "replay")
    write_table(fr.breaks_of(replayed), f"{out_dir}/breaks", "breaks")
    missing = write_table(fr.missing_frames(frames, manifest), f"{out_dir}/resend", "resend")
    report = write_table(fr.report_of(replayed, missing, manifest), f"{out_dir}/report", "report")
    discard(replayed)
    return report


def sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged break: the id expected and the id that arrived instead."""
    frames, manifest = _tables(spark, data_dir)
    return fr.sequence_breaks(frames, manifest)


def missing_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per transfer, the frame ids that never arrived: the resend list, written to
    ``out_dir`` in ranges of transfer and frame."""
    frames, manifest = _tables(spark, data_dir)
    return write_table(fr.missing_frames(frames, manifest).repartitionByRange("transfer_id", "frame_id"), out_dir, "resend")


def merge_retransmits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One kept copy per frame id from originals and resent frames."""
    frames, manifest = _tables(spark, data_dir)
    return fr.merge_retransmits(frames, read_table(spark, data_dir, "resent_frames"), manifest)


def still_missing_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer, ids still absent after the resend and whether it completed."""
    frames, manifest = _tables(spark, data_dir)
    return fr.still_missing(frames, read_table(spark, data_dir, "resent_frames"), manifest)


def reassemble_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bytes of every fully received file, in chunks of 64 frames, written to ``out_dir``
    with one folder per transfer. A long file's chunks are written by several tasks."""
    merged = merge_retransmits(spark, data_dir)
    files = fr.reassemble(merged, read_table(spark, data_dir, "transfer_manifest"), FRAMES_PER_CHUNK)
    ordered = files.repartitionByRange("transfer_id", "chunk_no").sortWithinPartitions("transfer_id", "chunk_no")
    return write_table(ordered, out_dir, "files", ("transfer_id",))


def transfer_loss_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client host: transfers, empty transfers, frames announced and missing."""
    frames, manifest = _tables(spark, data_dir)
    missing = fr.missing_frames(frames, manifest).groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("_missing")
    )
    per_transfer = manifest.join(missing, "transfer_id", "left")
    zero = F.lit(0).cast("long")
    grouped = per_transfer.groupBy("client_host").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("total_frames") <= 0).alias("empty_transfers"),
        F.coalesce(F.sum(F.when(F.col("total_frames") > 0, F.col("total_frames"))), zero).alias(
            "frames_announced"
        ),
        F.coalesce(F.sum("_missing"), zero).alias("frames_missing"),
    )
    return grouped.withColumn(
        "loss_share",
        F.when(
            F.col("frames_announced") != 0,
            F.col("frames_missing").cast("double") / F.col("frames_announced"),
        ),
    )


def frame_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frames a receiver cannot use as they are, with the first reason, written to the
    quarantine table ``out_dir`` with one folder per reason."""
    frames, manifest = _tables(spark, data_dir)
    return write_table(fr.validate_frames(frames, manifest), out_dir, "quarantine", ("reason",))


_REPLAY_CTES = """
frames AS (
  SELECT DISTINCT ON (transfer_id, arrival_no) transfer_id, arrival_no, frame_id, length
  FROM udp_frames
), listed AS (
  SELECT f.*, m.total_frames FROM frames f JOIN transfer_manifest m USING (transfer_id)
  WHERE m.total_frames > 0
), stepped AS (
  SELECT *, coalesce(lag(frame_id) OVER (PARTITION BY transfer_id ORDER BY arrival_no) + 1, 1)
            AS expected_id
  FROM listed
), stops AS (
  SELECT transfer_id, min(arrival_no) AS stop_no FROM listed
  WHERE frame_id >= total_frames GROUP BY 1
), replay AS (
  SELECT s.* FROM stepped s LEFT JOIN stops t USING (transfer_id)
  WHERE t.stop_no IS NULL OR s.arrival_no <= t.stop_no
)"""

_MISSING_CTES = """
expected AS (
  SELECT transfer_id, unnest(range(1, total_frames + 1)) AS frame_id
  FROM transfer_manifest WHERE total_frames > 0
), missing AS (
  SELECT e.transfer_id, e.frame_id FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM udp_frames f
                    WHERE f.transfer_id = e.transfer_id AND f.frame_id = e.frame_id)
)"""

TRANSFER_RECEIVE_REPORT_SQL = "WITH " + _REPLAY_CTES + "," + _MISSING_CTES + """,
reads AS (
  SELECT transfer_id, count(*) AS frames_read,
         count(*) FILTER (WHERE frame_id <> expected_id) AS breaks,
         sum(CASE WHEN frame_id = expected_id THEN length ELSE 0 END) AS bytes_received
  FROM replay GROUP BY 1
), missing_counts AS (
  SELECT transfer_id, count(*) AS missing_count FROM missing GROUP BY 1
)
SELECT m.transfer_id, m.total_frames,
       coalesce(r.frames_read, 0) AS frames_read,
       coalesce(r.breaks, 0) AS breaks,
       CAST(coalesce(r.bytes_received, 0) AS BIGINT) AS bytes_received,
       coalesce(c.missing_count, 0) AS missing_count,
       CASE WHEN m.total_frames <= 0 THEN 'empty'
            WHEN coalesce(c.missing_count, 0) = 0 THEN 'complete'
            ELSE 'incomplete' END AS status
FROM transfer_manifest m
LEFT JOIN reads r USING (transfer_id)
LEFT JOIN missing_counts c USING (transfer_id)
"""

SEQUENCE_BREAKS_SQL = "WITH " + _REPLAY_CTES + """
SELECT transfer_id,
       row_number() OVER (PARTITION BY transfer_id ORDER BY arrival_no) AS break_no,
       arrival_no, expected_id, frame_id AS received_id
FROM replay WHERE frame_id <> expected_id
"""

MISSING_FRAMES_SQL = "WITH " + _MISSING_CTES + "\nSELECT transfer_id, frame_id FROM missing\n"

_MERGED_CTES = """
tagged AS (
  SELECT *, 'original' AS source, 0 AS rank FROM udp_frames
  UNION ALL
  SELECT *, 'resent' AS source, 1 AS rank FROM resent_frames
), in_range AS (
  SELECT t.* FROM tagged t JOIN transfer_manifest m USING (transfer_id)
  WHERE m.total_frames > 0 AND t.frame_id BETWEEN 1 AND m.total_frames
), merged AS (
  SELECT DISTINCT ON (transfer_id, frame_id) transfer_id, frame_id, arrival_no, source,
         length, payload
  FROM in_range ORDER BY transfer_id, frame_id, arrival_no, rank
)"""

MERGE_RETRANSMITS_SQL = "WITH " + _MERGED_CTES + "\nSELECT * FROM merged\n"

STILL_MISSING_AFTER_RESEND_SQL = "WITH " + _MISSING_CTES + """,
after AS (
  SELECT * FROM missing s
  WHERE NOT EXISTS (SELECT 1 FROM resent_frames r
                    WHERE r.transfer_id = s.transfer_id AND r.frame_id = s.frame_id)
), b AS (
  SELECT transfer_id, count(*) AS n FROM missing GROUP BY 1
), a AS (
  SELECT transfer_id, count(*) AS n, list(frame_id ORDER BY frame_id) AS ids FROM after GROUP BY 1
)
SELECT m.transfer_id,
       coalesce(b.n, 0) AS missing_before,
       coalesce(a.n, 0) AS missing_after,
       coalesce(b.n, 0) - coalesce(a.n, 0) AS recovered,
       coalesce(a.n, 0) = 0 AS complete,
       coalesce(a.ids, CAST([] AS BIGINT[])) AS still_missing
FROM transfer_manifest m LEFT JOIN b USING (transfer_id) LEFT JOIN a USING (transfer_id)
WHERE m.total_frames > 0
"""

REASSEMBLE_FILES_SQL = "WITH " + _MERGED_CTES + """,
complete AS (
  SELECT g.transfer_id FROM (SELECT transfer_id, count(*) AS n FROM merged GROUP BY 1) g
  JOIN transfer_manifest m USING (transfer_id) WHERE g.n = m.total_frames
), parts AS (
  SELECT transfer_id, (frame_id - 1) // 64 + 1 AS chunk_no, frame_id,
         CASE WHEN octet_length(payload) > length
              THEN unhex(substr(hex(payload), 1, CAST(2 * length AS BIGINT)))
              ELSE payload END AS bytes
  FROM merged WHERE transfer_id IN (SELECT transfer_id FROM complete)
), chunks AS (
  SELECT transfer_id, chunk_no, string_agg(hex(bytes), '' ORDER BY frame_id) AS hex_content
  FROM parts GROUP BY 1, 2
)
SELECT transfer_id, chunk_no, CAST(length(hex_content) / 2 AS BIGINT) AS chunk_bytes,
       unhex(hex_content) AS content
FROM chunks
"""

TRANSFER_LOSS_BY_HOST_SQL = "WITH " + _MISSING_CTES + """,
missing_counts AS (SELECT transfer_id, count(*) AS n FROM missing GROUP BY 1),
per_host AS (
  SELECT m.client_host, count(*) AS transfers,
         count(*) FILTER (WHERE m.total_frames <= 0) AS empty_transfers,
         CAST(coalesce(sum(m.total_frames) FILTER (WHERE m.total_frames > 0), 0) AS BIGINT)
           AS frames_announced,
         CAST(coalesce(sum(c.n), 0) AS BIGINT) AS frames_missing
  FROM transfer_manifest m LEFT JOIN missing_counts c USING (transfer_id)
  GROUP BY m.client_host
)
SELECT *, CASE WHEN frames_announced <> 0
               THEN CAST(frames_missing AS DOUBLE) / frames_announced END AS loss_share
FROM per_host
"""

FRAME_VALIDATION_SQL = """
WITH frames AS (
  SELECT DISTINCT ON (transfer_id, arrival_no) * FROM udp_frames
), firsts AS (
  SELECT transfer_id, frame_id, min(arrival_no) AS first_no FROM frames GROUP BY 1, 2
), flagged AS (
  SELECT f.transfer_id, f.arrival_no, f.frame_id, f.length,
         CAST(octet_length(f.payload) AS BIGINT) AS payload_bytes,
         CASE WHEN m.transfer_id IS NULL THEN 'unknown_transfer'
              WHEN f.frame_id < 1 OR f.frame_id > m.total_frames THEN 'out_of_range'
              WHEN f.arrival_no > x.first_no THEN 'repeat'
              WHEN octet_length(f.payload) > f.length THEN 'padded'
              WHEN octet_length(f.payload) < f.length THEN 'short' END AS reason
  FROM frames f
  LEFT JOIN transfer_manifest m USING (transfer_id)
  JOIN firsts x ON x.transfer_id = f.transfer_id AND x.frame_id = f.frame_id
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""
