"""Worked examples and properties of the sensor jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from fieldlab.operators.blocks import block_average, peaks_with_holdoff, record_peaks

EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _blocks(spark, points, device=1):
    """Made-up block rows for the test, one per (milliseconds, level) point."""
    rows = [(device, i + 1, EPOCH + dt.timedelta(milliseconds=ms), float(v)) for i, (ms, v) in enumerate(points)]
    return spark.createDataFrame(rows, "device_id long, block_no long, ts timestamp, mean_level double")


def test_block_average_drops_incomplete_tail(spark):
    rows = [(7, s, EPOCH + dt.timedelta(seconds=s), float(s), EPOCH) for s in range(1, 26)]
    rows += [(7, 3, EPOCH + dt.timedelta(seconds=3), 3.0, EPOCH)]  # a repeated delivery
    rows += [(7, 30, EPOCH, None, EPOCH)]  # a failed read
    reads = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, level float, received_at timestamp")
    got = block_average(reads, 10, width=4).orderBy("block_no").collect()
    assert [(r.block_no, r.first_seq, r.last_seq, r.mean_level) for r in got] == [
        (1, 1, 10, 5.5),
        (2, 11, 20, 15.5),
    ]
    assert got[1].ts == (EPOCH + dt.timedelta(seconds=20)).replace(tzinfo=None)


def test_record_peaks_and_holdoff_example(spark):
    blocks = _blocks(spark, [(0, 0), (50, 0.2), (100, 0.9), (3100, 0.2), (3150, 0.5)])
    peaks = [r.block_no for r in record_peaks(blocks).orderBy("block_no").collect()]
    alerts = [r.block_no for r in peaks_with_holdoff(blocks, 0.0, 3000).orderBy("block_no").collect()]
    assert peaks == [2, 3]
    assert alerts == [2, 5]


def _walk(points, floor, holdoff_ms):
    maximum, hold, out = floor, None, []
    for i, (ms, v) in enumerate(points):
        if hold is not None and ms < hold:
            continue
        if v > maximum:
            out.append(i + 1)
            maximum, hold = v, ms + holdoff_ms
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_holdoff_matches_direct_walk(spark, seed):
    rnd = random.Random(seed)
    data, frames = {}, []
    for device in (1, 2, 3):
        ms, pts = 0, []
        for _ in range(300):
            ms += rnd.choice([10, 50, 200, 900, 2500, 4000])
            drift = ms / 400000.0 if device == 2 else 0.0
            pts.append((ms, round(rnd.random() * 0.8 + drift, 3)))
        data[device] = pts
        frames.append(_blocks(spark, pts, device))
    df = frames[0].unionByName(frames[1]).unionByName(frames[2])
    got = peaks_with_holdoff(df, 0.1, 3000, width=8).collect()
    for device, pts in data.items():
        assert sorted(r.block_no for r in got if r.device_id == device) == _walk(pts, 0.1, 3000)
