"""Property tests: block averages and record peaks against a direct
computation on random reads with repeats, failed reads and counter gaps, for
several range widths; scratch folders live under the checkpoint directory."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldlab.operators.blocks import block_average, record_peaks
from fieldlab.session import scratch_dir

EPOCH = dt.datetime(2026, 3, 1)
SCHEMA = "device_id long, seq long, ts timestamp, level float, received_at timestamp"

# One level per (device, seq) (rows sharing those are copies), plus repeats.
reads_strategy = st.dictionaries(
    st.tuples(st.integers(1, 3), st.integers(1, 120)),
    st.one_of(st.none(), st.integers(0, 1000).map(lambda x: x / 1000.0)),
    max_size=150,
).flatmap(
    lambda levels: (st.lists(st.sampled_from(sorted(levels)), max_size=20) if levels else st.just([])).map(
        lambda repeats: [(d, s, levels[(d, s)]) for d, s in sorted(levels) + repeats]
    )
)


def _direct_blocks(reads, n=10):
    first = {(device, seq): level for device, seq, level in reads}
    out = {}
    for device in sorted({d for d, _ in first}):
        valid = sorted((s, lv) for (d, s), lv in first.items() if d == device and lv is not None)
        for b in range(len(valid) // n):
            chunk = valid[b * n:(b + 1) * n]
            out[(device, b + 1)] = (chunk[0][0], chunk[-1][0], sum(v for _, v in chunk) / n)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reads=reads_strategy, width=st.sampled_from([4, 16, 1 << 16]))
def test_block_average_matches_direct(spark, reads, width):
    # Levels are floats, so compare with the float32 value the table stores.
    stored = [(d, s, None if lv is None else float(np.float32(lv))) for d, s, lv in reads]
    rows = [(d, s, EPOCH + dt.timedelta(seconds=s), lv, EPOCH) for d, s, lv in reads]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.device_id, r.block_no): (r.first_seq, r.last_seq, r.mean_level)
           for r in block_average(df, 10, width).collect()}
    want = _direct_blocks(stored)
    assert got.keys() == want.keys()
    for k, (f, last, mean) in want.items():
        assert got[k][:2] == (f, last) and abs(got[k][2] - mean) < 1e-9
    peaks = sorted((r.device_id, r.block_no) for r in record_peaks(block_average(df, 10, width), 0.0, width).collect())
    expected = []
    for device in sorted({d for d, _ in want}):
        best = 0.0
        for (d, b), (_, _, mean) in sorted(want.items()):
            if d == device and mean > best:
                expected.append((d, b))
                best = mean
    assert peaks == expected


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    first, second = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    base = spark.sparkContext.getCheckpointDir()
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
    assert first != second


FRAME_SCHEMA = "transfer_id long, arrival_no long, frame_id long, length long, payload binary"
MANIFEST_SCHEMA = "transfer_id long, file_name string, total_frames long, client_host string, requested_at timestamp"

# Made-up transfers: announced totals and the frame ids as they arrive.
transfers_strategy = st.lists(
    st.tuples(st.integers(-1, 12), st.lists(st.integers(0, 14), max_size=25)),
    min_size=1,
    max_size=4,
)


def _direct_replay(total, ids):
    expected, reads, breaks, accepted, log = 1, 0, 0, 0, []
    if total <= 0:
        return 0, 0, 0, []
    for arrival, frame in enumerate(ids, start=1):
        reads += 1
        if frame == expected:
            accepted += 1
        else:
            breaks += 1
            log.append((breaks, arrival, expected, frame))
        expected = frame + 1
        if expected > total:
            break
    return reads, breaks, accepted, log


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(transfers=transfers_strategy, width=st.sampled_from([2, 5, 1 << 16]))
def test_replay_matches_direct(spark, transfers, width):
    from fieldlab.operators import frames as fr

    frames, manifest = [], []
    for t, (total, ids) in enumerate(transfers, start=1):
        manifest.append((t, f"f{t}", total, "h", None))
        frames += [(t, i + 1, f, 10, bytes(10)) for i, f in enumerate(ids)]
    fdf = spark.createDataFrame(frames, FRAME_SCHEMA).repartition(3)
    mdf = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    report = {r.transfer_id: r for r in fr.transfer_report(fdf, mdf, width).collect()}
    breaks = sorted(tuple(r) for r in fr.sequence_breaks(fdf, mdf, width).collect())
    missing = sorted(tuple(r) for r in fr.missing_frames(fdf, mdf).collect())
    want_breaks, want_missing = [], []
    for t, (total, ids) in enumerate(transfers, start=1):
        reads, n_breaks, accepted, log = _direct_replay(total, ids)
        gone = [f for f in range(1, total + 1) if f not in set(ids)] if total > 0 else []
        r = report[t]
        assert (r.frames_read, r.breaks, r.bytes_received, r.missing_count) == (reads, n_breaks, 10 * accepted, len(gone))
        assert r.status == ("empty" if total <= 0 else "complete" if not gone else "incomplete")
        want_breaks += [(t, *entry) for entry in log]
        want_missing += [(t, f) for f in gone]
    assert breaks == sorted(want_breaks)
    assert missing == sorted(want_missing)
