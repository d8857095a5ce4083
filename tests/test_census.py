"""Worked examples and laws of the census operators."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fieldlab.operators import encode, evaluate, profile
from fieldlab.plans import census


def test_category_index_and_drop_last_one_hot(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "id long, v string")
    long = encode.long_categories(df, "id", ["v"])
    index = encode.category_index(long)
    got = {r.category: r.category_index for r in index.collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    coded = {r.id: r.indicator for r in encode.one_hot_long(long, index).collect()}
    assert coded[3] == [1.0, 0.0] and coded[2] == [0.0, 1.0] and coded[1] == [0.0, 0.0]
    assert coded[5] is None


def test_hash_split_is_stable_disjoint_and_near_weights(spark):
    folder = os.path.join(data_root(), "sf0.1")
    a = census.census_train_test_split(spark, folder)
    b = census.census_train_test_split(spark, folder).repartition(7)
    rows_a = {r.record_id: r.split for r in a.collect()}
    rows_b = {r.record_id: r.split for r in b.collect()}
    assert rows_a == rows_b
    n = len(rows_a)
    share = sum(1 for s in rows_a.values() if s == "train") / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)


def test_auc_example_and_ties(spark):
    df = spark.createDataFrame(
        [("s", 1, 0), ("s", 4, 0), ("s", 4, 1), ("s", 8, 1)], "k string, score long, label int"
    )
    row = evaluate.area_under_roc_integral(df, ["k"], "score", "label", width=2).collect()[0]
    assert row.area_under_roc == pytest.approx(0.875)
    assert (row.positives, row.negatives) == (2, 2)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0), (5.0, 3.0), (7.0, 6.0)], "prediction double, label double")
    r = evaluate.regression_metrics(df).collect()[0]
    assert (r.mse, r.mae, r.explained_variance) == (1.5, 1.0, 5.5)
    assert r.rmse == pytest.approx(1.224745, abs=1e-6)
    assert r.r2 == pytest.approx(0.571429, abs=1e-6)


def test_accuracy_plus_error_is_one(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (2.0, 2.0)], "label double, prediction double")
    acc = evaluate.accuracy(df).collect()[0].accuracy
    err = evaluate.error_rate(df).collect()[0].error
    assert acc + err == pytest.approx(1.0)


def test_crosstab_orders_keys_as_text(spark):
    # Made-up census rows for the test.
    df = spark.createDataFrame([(100, "<=50K"), (17, ">50K"), (None, "x"), (9, "<=50K")], "age long, income string")
    got = profile.crosstab_counts(df, F.col("age"), F.col("income"), ["<=50K", ">50K"],
                                  ["low_count", "high_count"], "age_income", other="other_count").collect()
    assert [r.age_income for r in got] == ["100", "17", "9", "null"]
    assert sum(r.low_count + r.high_count + r.other_count for r in got) == 4


def test_clean_keeps_every_record_once(spark):
    folder = os.path.join(data_root(), "odd")
    raw = census.records(spark, folder)
    cleaned, quarantined = census.clean_and_quarantine(raw)
    assert cleaned.count() + quarantined.count() == raw.count()
    assert cleaned.where(F.col("workclass") != F.trim("workclass")).count() == 0


def test_drop_rare_countries_law(spark):
    folder = os.path.join(data_root(), "sf0.01")
    kept = census.census_drop_rare_countries(spark, folder)
    counts = census.records(spark, folder).groupBy(F.trim("native_country").alias("c")).count()
    rare = counts.where("count < 10 and c is not null").select("c")
    assert kept.join(rare, F.trim(kept.native_country) == rare.c, "left_semi").count() == 0
