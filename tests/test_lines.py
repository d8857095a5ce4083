"""Line numbering across splits and files, positional pairing, and the text
formats of the activity data set's text files."""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldlab.sources.delimited import cast_columns
from fieldlab.sources.lines import (
    read_activity_name_lines,
    read_feature_lines,
    read_segment_lines,
    read_value_lines,
    scan_lines,
    zip_by_position,
)


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_line_numbers_span_splits_and_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = [f"{i} " + "x" * (i % 17) for i in range(1, 3001)]
    _write_lines(folder, "part-00000", lines[:1700])
    _write_lines(folder, "part-00001", lines[1700:])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        rows = sorted((r.line_no, r.value) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i + 1, v) for i, v in enumerate(lines)]


def test_zip_by_position_label_side_drives(spark):
    labels = spark.createDataFrame([(1, 3), (2, 5)], "line_no long, label int")
    features = spark.createDataFrame([(1, [0.1]), (2, [0.2]), (3, [0.3])], "line_no long, features array<double>")
    got = sorted(tuple(r) for r in zip_by_position(labels, features).collect())
    assert got == [(1, 3, [0.1]), (2, 5, [0.2])]
    short = spark.createDataFrame([(1, [0.1])], "line_no long, features array<double>")
    with pytest.raises(Exception):
        zip_by_position(labels, short).collect()


def test_activity_text_formats(spark):
    # The file contents below are made up for the test.
    folder = tempfile.mkdtemp(prefix="orig-")
    _write_lines(folder, "labels.txt", ["1 1 5 250 1232", "1 1 7 1233 1392"])
    _write_lines(folder, "activity_labels.txt", ["1 WALKING_LEVEL ", "12 RECLINED_TO_UPRIGHT "])
    _write_lines(folder, "y.txt", ["5", "7", "1"])
    _write_lines(folder, "x.txt", ["  0.1 -0.2  3e-1", " 1 2 3", "4 5 6"])
    segs = read_segment_lines(spark, f"{folder}/labels.txt").collect()
    assert [tuple(s) for s in segs] == [(1, 1, 5, 250, 1232), (1, 1, 7, 1233, 1392)]
    names = {r.activity_id: r.name for r in read_activity_name_lines(spark, f"{folder}/activity_labels.txt").collect()}
    assert names == {1: "WALKING_LEVEL ", 12: "RECLINED_TO_UPRIGHT "}
    points = zip_by_position(read_value_lines(spark, f"{folder}/y.txt", "label"),
                             read_feature_lines(spark, f"{folder}/x.txt"))
    assert sorted(tuple(r) for r in points.collect()) == [
        (1, 5, [0.1, -0.2, 0.3]), (2, 7, [1.0, 2.0, 3.0]), (3, 1, [4.0, 5.0, 6.0])
    ]


def test_cast_columns_turns_malformed_text_into_null(spark):
    df = spark.createDataFrame([("39", "7"), ("x", None)], "age string, hours string")
    got = cast_columns(df, ["age", "hours"], "bigint").collect()
    assert [tuple(r) for r in got] == [(39, 7), (None, None)]


