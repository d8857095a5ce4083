"""Worked examples of the receiver replay, resend lists and reassembly."""

from __future__ import annotations

from fieldlab.operators import frames as fr

FRAME_SCHEMA = "transfer_id long, arrival_no long, frame_id long, length long, payload binary"
MANIFEST_SCHEMA = "transfer_id long, file_name string, total_frames long, client_host string, requested_at timestamp"


def _frames(spark, transfer, ids, size=100):
    """Made-up frames for the test: one byte value repeated per frame."""
    return spark.createDataFrame(
        [(transfer, i + 1, f, size, bytes([f % 256]) * size) for i, f in enumerate(ids)], FRAME_SCHEMA
    )


def _manifest(spark, rows):
    return spark.createDataFrame([(t, f"f{t}", n, "h", None) for t, n in rows], MANIFEST_SCHEMA)


def test_replay_examples(spark):
    frames = _frames(spark, 1, [1, 2, 5, 4, 5, 6]).unionByName(_frames(spark, 2, [1, 4, 2, 3]))
    manifest = _manifest(spark, [(1, 6), (2, 4), (3, 0)])
    report = {r.transfer_id: r for r in fr.transfer_report(frames, manifest, width=2).collect()}
    assert (report[1].breaks, report[1].bytes_received, report[1].missing_count) == (2, 400, 1)
    assert (report[2].breaks, report[2].bytes_received, report[2].frames_read) == (1, 100, 2)
    assert report[3].status == "empty" and report[3].frames_read == 0
    assert report[2].status == "complete" and report[1].status == "incomplete"
    breaks = sorted((r.transfer_id, r.break_no, r.expected_id, r.received_id)
                    for r in fr.sequence_breaks(frames, manifest, width=2).collect())
    assert breaks == [(1, 1, 3, 5), (1, 2, 6, 4), (2, 1, 2, 4)]
    missing = [(r.transfer_id, r.frame_id) for r in fr.missing_frames(frames, manifest).collect()]
    assert missing == [(1, 3)]


def test_merge_and_reassemble(spark):
    frames = _frames(spark, 1, [1, 2, 4, 2])
    padded = spark.createDataFrame([(1, 9, 3, 2, b"ab\x00\x00")], FRAME_SCHEMA)
    manifest = _manifest(spark, [(1, 4)])
    merged = fr.merge_retransmits(frames, padded, manifest)
    rows = {r.frame_id: r for r in merged.collect()}
    assert rows[2].arrival_no == 2 and rows[3].source == "resent"
    still = fr.still_missing(frames, padded, manifest).collect()[0]
    assert (still.missing_before, still.missing_after, still.complete) == (1, 0, True)
    chunks = fr.reassemble(merged, manifest, frames_per_chunk=2).orderBy("chunk_no").collect()
    assert [c.chunk_bytes for c in chunks] == [200, 102]
    assert bytes(chunks[1].content) == b"ab" + bytes([4]) * 100
