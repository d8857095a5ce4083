"""Model jobs against independent computations: NumPy least squares, the
worked gradient-descent example, and the laws of the fitted tree and the
logistic scores."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fieldlab.operators import linear
from fieldlab.plans import activity_models, census_models
from fieldlab.plans.activity import labelled_points


def _points_df(spark, xs, ys):
    return spark.createDataFrame([(list(map(float, x)), float(y)) for x, y in zip(xs, ys)],
                                 "features array<double>, label double").repartition(3)


def test_least_squares_worked_example(spark):
    factor = linear.qr_factor(_points_df(spark, [[1, 0], [0, 1], [1, 1]], [1, 2, 3]), "features", "label", 2)
    assert np.allclose(linear.least_squares(factor, 2), [1.0, 2.0])


def test_gradient_descent_worked_example(spark):
    factor = linear.qr_factor(_points_df(spark, [[1, 0], [0, 1], [1, 1]], [1, 2, 3]), "features", "label", 2)
    w, t = linear.gradient_descent(factor, 2, step=0.5, iterations=100)
    assert t == 46
    assert np.allclose(w, [1.059830, 1.936750], atol=1e-6)


def test_minimum_norm_solution_when_underdetermined(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 50))
    y = rng.normal(size=30)
    factor = linear.qr_factor(_points_df(spark, x, y), "features", "label", 50)
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(linear.least_squares(factor, 50), want, atol=1e-8)


def test_linear_fit_matches_numpy_on_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    points = labelled_points(spark, data_dir).where(F.col("split") == "train").toPandas()
    x = np.vstack(points.features.to_list())
    want = np.linalg.lstsq(x, points.label.to_numpy(), rcond=None)[0]
    got = activity_models.window_linear_fit(spark, data_dir).orderBy("feature_no").toPandas()
    assert len(got) == 561
    assert np.allclose(got.weight.to_numpy(), want, atol=1e-6)


def test_tree_laws(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    summary = activity_models.activity_tree_classifier(spark, data_dir).collect()[0]
    rules = activity_models.activity_tree_rules(spark, data_dir).collect()
    predictions = activity_models.activity_tree_predictions(spark, data_dir).collect()
    ids = {r.node_id for r in rules}
    assert 0 <= summary.test_error <= 1 and summary.depth <= 5 and summary.node_count == len(rules)
    for r in rules:
        if not r.is_leaf:
            assert 2 * r.node_id in ids and 2 * r.node_id + 1 in ids and r.feature_name
        assert 1 <= r.predicted_id <= 12
    wrong = sum(1 for p in predictions if not p.correct)
    assert wrong / len(predictions) == pytest.approx(summary.test_error)
    assert len(predictions) == summary.test_rows


def test_logistic_scores_laws(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = census_models.census_logistic_scores(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert 0 < r.probability < 1
        assert r.probability == pytest.approx(1 / (1 + np.exp(-r.margin)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    coefs = census_models.census_logistic_coefficients(spark, data_dir).collect()
    assert sorted(r.position for r in coefs) == list(range(-1, len(coefs) - 1))


def test_confusion_and_class_balance_laws(spark):
    folder = os.path.join(data_root(), "sf0.1")
    summary = activity_models.activity_tree_classifier(spark, folder).collect()[0]
    cells = activity_models.activity_tree_confusion(spark, folder).collect()
    total = sum(c.windows for c in cells)
    wrong = sum(c.windows for c in cells if c.activity_id != c.predicted_id)
    assert total == summary.test_rows and wrong / total == pytest.approx(summary.test_error)
    balance = census_models.census_class_balance(spark, os.path.join(data_root(), "sf0.01")).collect()
    test = [r for r in balance if r.split == "test"]
    assert sum(r.records for r in test) == sum(r.predicted for r in test)
    assert all(r.predicted is None for r in balance if r.split == "train")


def test_each_subject_is_predicted_by_the_others_alone(spark):
    rows = [(i, i % 3, 1 + i % 2, [float(i % 2), 0.5]) for i in range(60)]
    odd = [(i, s, 2 if s == 0 else a, f) for i, s, a, f in rows]  # subject 0's own labels differ
    schema = "window_id long, subject_id int, activity_id int, features array<double>"
    first, second = (activity_models.predict_each_subject(spark.createDataFrame(r, schema)).where("subject_id = 0").collect() for r in (rows, odd))
    assert len(first) == 20 and all(r.predicted_id == r.activity_id for r in first)
    assert {r.window_id: r.predicted_id for r in first} == {r.window_id: r.predicted_id for r in second}
    alone = activity_models.predict_each_subject(spark.createDataFrame(rows, schema).where("subject_id = 1"))
    assert {r.predicted_id for r in alone.collect()} == {None}
