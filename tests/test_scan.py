"""The range-split scans agree with a plain per-key window, also when ranges are
tiny so that every key spans many ranges."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldlab.operators.scan import (
    explode_id_range,
    with_next,
    with_position,
    with_previous,
    with_running_before,
)


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for key in range(4):
        orders = rnd.sample(range(-50, 400), 60 if key else 150)
        for o in orders:
            value = None if rnd.random() < 0.1 else rnd.uniform(-5, 5)
            rows.append((key, o, value))
    return rows


def test_scans_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k long, o long, v double")
    w = Window.partitionBy("k").orderBy("o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "k", "o",
        F.row_number().over(w).alias("pos"),
        F.lag("o").over(w).alias("prev_o"),
        F.lag("v").over(w).alias("prev_v"),
        F.lead("o").over(w).alias("next_o"),
        F.lead("v").over(w).alias("next_v"),
        F.max("v").over(before).alias("mx"),
        F.sum("v").over(before).alias("sm"),
    ).orderBy("k", "o").collect()
    for width in (3, 16, 1 << 16):
        got = with_position(df, ["k"], "o", "pos", width)
        got = with_previous(got, ["k"], "o", ["v"], width=width)
        got = with_next(got, ["k"], "o", ["v"], width=width)
        got = with_running_before(got, ["k"], "o", "v", "max", "mx", width)
        got = with_running_before(got, ["k"], "o", "v", "sum", "sm", width)
        rows = got.select("k", "o", "pos", "prev_o", "prev_v", "next_o", "next_v", "mx", "sm").orderBy(
            "k", "o"
        ).collect()
        assert len(rows) == len(expected)
        for a, b in zip(rows, expected):
            assert a[:7] == b[:7]
            assert a["mx"] == b["mx"]
            assert (a["sm"] is None and b["sm"] is None) or abs(a["sm"] - b["sm"]) < 1e-9


def test_explode_id_range_covers_each_id_once(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 1, 0), (3, 5, 23), (4, -3, 2)], "t long, lo long, hi long")
    got = explode_id_range(df, ["t"], F.col("lo"), F.col("hi"), "id", chunk=4)
    rows = sorted((r.t, r.id) for r in got.select("t", "id").collect())
    want = sorted((t, i) for t, lo, hi in [(1, 1, 10), (2, 1, 0), (3, 5, 23), (4, -3, 2)] for i in range(lo, hi + 1))
    assert rows == want
