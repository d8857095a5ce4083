"""Intermediate tables."""

from __future__ import annotations

import time

from fieldlab.llm.similarity_join import commonness
from fieldlab.session import materialize


def test_materialize_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    rows = materialize(spark.range(1000).repartition(3, "id"))
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_counting_shingles_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    ranks = commonness(spark.createDataFrame([("one two three",), ("one two three four",)], "text string"), 3)
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert ranks.any()
