"""Worked examples of windows, segment labelling and text points."""

from __future__ import annotations

import tempfile

import pytest

from fieldlab.operators.intervals import label_samples, segment_windows
from fieldlab.sources.points import read_dense_points, read_libsvm_points, write_dense_points, write_libsvm_points

SAMPLE_SCHEMA = "experiment_id long, sample_no long, acc_x double, acc_y double, acc_z double, " \
                "gyro_x double, gyro_y double, gyro_z double"
SEGMENT_SCHEMA = "experiment_id long, subject_id int, activity_id int, start_sample long, end_sample long"


def test_window_counts_per_segment_length(spark):
    lengths = [127, 128, 191, 192, 983]
    segments, start = [], 1
    for i, n in enumerate(lengths):
        segments.append((1, 3, i + 1, start, start + n - 1))
        start += n + 5
    samples = [(1, s, float(s), 0.0, 0.0, 0.0, 0.0, None if s == 200 else 1.0) for s in range(1, start)]
    samples += samples[:3]  # repeated samples count once
    windows = segment_windows(
        spark.createDataFrame(samples, SAMPLE_SCHEMA), spark.createDataFrame(segments, SEGMENT_SCHEMA), bucket=64
    ).collect()
    per_activity = {}
    for w in windows:
        per_activity[w.activity_id] = per_activity.get(w.activity_id, 0) + 1
        assert w.acc_x == [float(s) for s in range(w.window_start, w.window_end + 1)]
    assert [per_activity.get(i + 1, 0) for i in range(5)] == [0, 1, 1, 2, 14]
    with_null = [w for w in windows if w.window_start <= 200 <= w.window_end]
    assert with_null and all(w.gyro_z[200 - w.window_start] is None for w in with_null)


def test_missing_sample_is_null_element(spark):
    samples = [(1, s, float(s), 0.0, 0.0, 0.0, 0.0, 0.0) for s in range(1, 131) if s != 50]
    segments = [(1, 2, 4, 1, 130)]
    w = segment_windows(spark.createDataFrame(samples, SAMPLE_SCHEMA),
                        spark.createDataFrame(segments, SEGMENT_SCHEMA)).collect()
    assert len(w) == 1 and w[0].acc_x[49] is None and w[0].acc_x[50] == 51.0


def test_label_samples_bounds_are_inclusive(spark):
    samples = [(1, s, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for s in range(1, 30)]
    segments = [(1, 7, 1, 3, 9), (1, 7, 2, 10, 12), (1, 7, 3, 20, 25), (1, 7, 3, 20, 25)]
    got = label_samples(spark.createDataFrame(samples, SAMPLE_SCHEMA),
                        spark.createDataFrame(segments, SEGMENT_SCHEMA), bucket=4).collect()
    assert sorted(r.sample_no for r in got) == list(range(3, 13)) + list(range(20, 26))


def test_dense_points_label_last_or_first(spark):
    folder = tempfile.mkdtemp(prefix="dense-")
    points = spark.createDataFrame([([0.1, 0.2], 3.0, "train")], "features array<float>, label double, split string")
    write_dense_points(points, folder, partition_by="split")
    text = spark.read.text(f"{folder}/split=train").collect()[0].value
    assert text == "0.1 0.2 3.0"
    last = read_dense_points(spark, f"{folder}/split=train", "last").collect()[0]
    first = read_dense_points(spark, f"{folder}/split=train", "first").collect()[0]
    assert (last.label, last.features) == (3.0, [0.1, 0.2])
    assert first.label == pytest.approx(0.1) and first.features == [0.2, 3.0]


def test_libsvm_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="libsvm-") + "/p"
    points = spark.createDataFrame([([0.5, 0.0, 0.0, 2.0], 3.0)], "features array<float>, label double")
    write_libsvm_points(points, folder)
    assert spark.read.text(folder).collect()[0].value == "3.0 1:0.5 4:2.0"
    row = read_libsvm_points(spark, folder, 4).collect()[0]
    assert (row.label, row.features) == (3.0, [0.5, 0.0, 0.0, 2.0])
