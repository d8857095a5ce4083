"""Streaming jobs equal their batch counterparts across micro-batches and a
restart, with repeated deliveries, late reads and out-of-order landing."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import rows_of
from fieldlab.operators import frames as fr
from fieldlab.operators.blocks import block_average, peaks_with_holdoff
from fieldlab.sources.tables import SCHEMAS
from fieldlab.streaming import delivery, stateful

EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _folder(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _tables(spark, tmp):
    """A devices and manifest table for the streams (made-up test rows)."""
    spark.createDataFrame(
        [(1, "Thermistor ", "a", "x", "f", EPOCH), (2, "sound", None, "y", "f", EPOCH)], SCHEMAS["devices"]
    ).write.parquet(f"{tmp}/devices.parquet")
    spark.createDataFrame(
        [(10, "a.bin", 6, "h", EPOCH), (11, "b.bin", 4, None, EPOCH), (12, "c.bin", 0, "h", EPOCH)],
        SCHEMAS["transfer_manifest"],
    ).write.parquet(f"{tmp}/transfer_manifest.parquet")


def _reads(seed):
    rnd = random.Random(seed)
    rows = []
    for device in (1, 2):
        for seq in range(1, 400):
            ts = EPOCH + dt.timedelta(minutes=10 * seq)
            delay = dt.timedelta(hours=rnd.choice([0, 0, 0, 0, 1, 3]), seconds=1)
            level = None if rnd.random() < 0.02 else round(rnd.random(), 4)
            rows.append((device, seq, ts, level, ts + delay))
    rows += rows[5:15]  # repeated deliveries
    rows.sort(key=lambda r: r[4])
    return rows


def test_device_streams_equal_batch_after_restart(spark):
    tmp = _folder("stream-dev-")
    _tables(spark, tmp)
    rows = _reads(3)
    chunks = [rows[k * len(rows) // 6:(k + 1) * len(rows) // 6] for k in range(6)]
    for mode in ("blocks", "alerts"):
        src, out, ckpt = _folder("src-"), _folder("out-") + "/o", _folder("ck-")
        for k, chunk in enumerate(chunks):
            _land(spark, chunk, SCHEMAS["sensor_reads"], src)
            if k in (2, 5):
                stateful.start_device_stream(spark, src, tmp, out, ckpt, mode).awaitTermination()
        streamed = spark.read.parquet(out).count()
        got = stateful.finish_device_stream(spark, src, tmp, out, _folder("fl-") + "/f", mode)
        reads = spark.createDataFrame(rows, SCHEMAS["sensor_reads"])
        device = 1 if mode == "blocks" else 2
        blocks = block_average(reads.where(F.col("device_id") == device))
        want = (
            stateful.with_stream_temperature(blocks.drop("first_seq", "last_seq"))
            if mode == "blocks"
            else peaks_with_holdoff(blocks, 0.0, 3000)
        )
        assert streamed > 0
        assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


def test_waiting_reads_of_a_device_are_kept_compactly():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    # Made-up reads: the first one is missing until the end, so that all others wait.
    n, state, step = 50_000, State(), stateful._device_step(10, "alerts", 0.0, 3_000_000)
    reads = pd.DataFrame({"seq": np.arange(1, n + 1), "ts_us": np.arange(n) * 1_000_000, "level": np.arange(n) / n})
    assert not sum(map(len, step((1,), iter([reads[n // 2 :], reads[1 : n // 2]]), state)))
    assert sum(len(x) for x in state.get if isinstance(x, bytes)) == 24 * (n - 1)
    alerts = pd.concat(step((1,), iter([reads[:1]]), state))
    assert alerts["block_no"].tolist() == list(range(1, n // 10 + 1))
    assert not any(len(x) for x in state.get if isinstance(x, bytes))


def test_frame_monitor_example_across_batches(spark):
    tmp = _folder("stream-frames-")
    _tables(spark, tmp)
    schema = SCHEMAS["udp_frames"]

    def frames(transfer, ids, start=1):
        return [(transfer, start + i, f, 100, bytes(100)) for i, f in enumerate(ids)]

    first = frames(10, [1, 2, 5]) + frames(11, [1, 4]) + frames(99, [1])
    second = frames(10, [4, 5, 6], start=4) + frames(11, [2, 3], start=3) + frames(10, [5], start=5)
    src, out, ckpt = _folder("src-"), _folder("out-"), _folder("ck-")
    _land(spark, first, schema, src)
    stateful.start_frame_monitor(spark, src, tmp, out, ckpt).awaitTermination()
    _land(spark, second, schema, src)
    stateful.start_frame_monitor(spark, src, tmp, out, ckpt).awaitTermination()
    got = {r.transfer_id: r for r in stateful.frame_monitor_table(spark, tmp, out).collect()}
    assert (got[10].frames_read, got[10].breaks, got[10].bytes_received, got[10].finished) == (6, 2, 400, True)
    assert (got[11].frames_read, got[11].breaks, got[11].bytes_received, got[11].finished) == (2, 1, 100, True)
    assert got[12].finished and got[12].frames_read == 0
    breaks = sorted((r.transfer_id, r.break_no, r.expected_id, r.received_id)
                    for r in spark.read.parquet(f"{out}/breaks").collect())
    assert breaks == [(10, 1, 3, 5), (10, 2, 6, 4), (11, 1, 2, 4)]
    batch = {r.transfer_id: r for r in fr.transfer_report(
        spark.createDataFrame(first + second, schema), spark.read.parquet(f"{tmp}/transfer_manifest.parquet")
    ).collect()}
    for t in (10, 11, 12):
        assert (got[t].frames_read, got[t].breaks, got[t].bytes_received) == (
            batch[t].frames_read, batch[t].breaks, batch[t].bytes_received)


def test_reads_landing_days_late_are_not_lost(spark):
    tmp = _folder("stream-late-")
    _tables(spark, tmp)
    schema = SCHEMAS["sensor_reads"]
    # Made-up reads: read 25 of 60 lands 40 hours after all others.
    reads = [(1, s, EPOCH + dt.timedelta(seconds=s), s / 100, EPOCH + dt.timedelta(seconds=s)) for s in range(1, 61)]
    late = reads.pop(24)
    src, out, ckpt = _folder("src-"), _folder("out-") + "/o", _folder("ck-")
    _land(spark, reads, schema, src)
    stateful.start_device_stream(spark, src, tmp, out, ckpt, "blocks").awaitTermination()
    assert sorted(r.block_no for r in spark.read.parquet(out).collect()) == [1, 2]
    newer = (1, 61, EPOCH + dt.timedelta(hours=40), 0.5, EPOCH + dt.timedelta(hours=40))
    _land(spark, [newer], schema, src)
    _land(spark, [late], schema, src)
    stateful.start_device_stream(spark, src, tmp, out, ckpt, "blocks").awaitTermination()
    means = {r.block_no: r.mean_level for r in spark.read.parquet(out).collect()}
    assert means.keys() == set(range(1, 7))
    for block, mean in means.items():
        assert abs(mean - (10 * block - 4.5) / 100) < 1e-6


def test_files_are_delivered_once_with_resent_frames(spark):
    tmp = _folder("stream-files-")
    _tables(spark, tmp)
    schema = SCHEMAS["udp_frames"]
    # Made-up frames: transfer 10 has six frames, 11 has four, 12 is empty, 99 is not listed.
    frame = lambda transfer, arrival, frame_id: (transfer, arrival, frame_id, 2, bytes([64 + frame_id]) * (2 + frame_id % 2))
    landings = [
        ([frame(10, 1, 1), frame(10, 2, 3), frame(10, 3, 3), frame(10, 4, 6), frame(10, 5, 9), frame(99, 1, 1), frame(11, 1, 2)], []),
        ([frame(10, 6, 5), frame(11, 2, 1)], [frame(10, 7, 2)]),  # one of two missing frames, then a stop
        ([], [frame(10, 8, 4), frame(11, 3, 4)]),
        ([frame(10, 9, 4)], [frame(10, 10, 1)]),  # late copies change nothing
    ]
    src, more, out, ckpt = _folder("src-"), _folder("more-"), _folder("out-"), _folder("ck-")
    for originals, resent in landings:
        _land(spark, originals, schema, src)
        _land(spark, resent, schema, more)
        delivery.start_file_delivery(spark, src, more, tmp, out, ckpt).awaitTermination()
    assert [tuple(r) for r in delivery.delivered_files(spark, tmp, out).collect()] == [(10, "a.bin", 6, 12, 2, 8)]
    assert [bytes(r.content) for r in spark.read.parquet(f"{out}/files").collect()] == [b"AABBCCDDEEFF"]
    requests = _folder("rq-") + "/r"
    delivery.write_frames_to_request(spark, src, more, tmp, requests)
    assert [tuple(r) for r in spark.read.parquet(requests).collect()] == [(11, 3)]
