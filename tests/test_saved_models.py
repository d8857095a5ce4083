"""Saved models applied to rows that they weren't trained on."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F

from fieldlab.operators import trees
from fieldlab.operators.intervals import recording_windows
from fieldlab.plans import census_models, features
from fieldlab.plans.census import clean_and_quarantine, records
from fieldlab.session import scratch_dir


@pytest.fixture(scope="module")
def income_model(spark, sf_dir):
    folder = scratch_dir(spark, "income-model")
    report = census_models.train_income_classifier(spark, sf_dir, folder)
    assert {r.model for r in report.collect()} == {"base", "tuned"}
    return folder


def test_saved_income_model_scores_unlabelled_records(spark, sf_dir, income_model, monkeypatch):
    monkeypatch.setattr(census_models, "prepare", None)  # nothing may be fitted again
    got = {r.record_id: r for r in census_models.census_missing_income(spark, sf_dir, income_model).collect()}
    unusable = clean_and_quarantine(records(spark, sf_dir))[1].collect()
    assert got.keys() == {r.record_id for r in unusable}
    for r in unusable:
        known = None not in (r.age, r.fnlwgt, r.capital_gain, r.educational_num, r.capital_loss, r.hours_per_week)
        assert (got[r.record_id].probability is not None) == known == (got[r.record_id].predicted_income is not None)
    # One record alone, and with outer spaces, gets the same probability.
    one = next(r for r in unusable if got[r.record_id].probability is not None and r.workclass)
    alone = spark.createDataFrame([one], clean_and_quarantine(records(spark, sf_dir))[1].schema).withColumn("workclass", F.concat(F.lit("\t "), "workclass"))
    assert census_models.predict_income(alone, income_model).first().probability == got[one.record_id].probability


def test_test_predictions_are_written(spark, sf_dir, income_model):
    written = spark.read.parquet(f"{income_model}/test_predictions")
    counts = spark.read.parquet(f"{income_model}/class_counts").where("split = 'test'").agg(F.sum("count")).first()[0]
    report = spark.read.parquet(f"{income_model}/report").where("model = 'tuned'").first()
    assert written.count() == counts == report.test_rows
    assert written.where("label = prediction").count() / counts == pytest.approx(report.accuracy)


def test_windows_follow_complete_runs_of_samples(spark):
    # Made-up recording: it starts at 3, lacks sample 200, and has a repeat and a NULL.
    rows = [(1, n, None if n == 5 else float(n)) for n in range(3, 400) if n != 200] + [(1, 7, 7.0), (2, 1, 0.0)]
    got = recording_windows(spark.createDataFrame(rows, "experiment_id long, sample_no long, v double"), ["v"]).collect()
    assert sorted(r.window_start for r in got) == [3, 67, 259]
    first = next(r for r in got if r.window_start == 3)
    assert first.window_end == 130 and first.v == [3.0, 4.0, None, *map(float, range(6, 131))]


def test_whole_recordings_are_recognised(spark, sf_dir):
    folder = scratch_dir(spark, "tree")
    features.train_raw_sample_tree(spark, sf_dir, folder)
    windows = features.recording_activity_recognition(spark, sf_dir, folder).collect()
    model = DecisionTreeClassificationModel.load(f"{folder}/model")
    labelled = model.transform(trees.as_vectors(features.activity_feature_extraction(spark, sf_dir)))
    same = {(r.experiment_id, r.window_start): (int(r.prediction) + 1, r.activity_id) for r in labelled.select("experiment_id", "window_start", "prediction", "activity_id").collect()}
    shared = [r for r in windows if (r.experiment_id, r.window_start) in same]
    assert all((r.predicted_id, r.activity_id) == same[r.experiment_id, r.window_start] for r in shared)
    assert len(windows) == len({(r.experiment_id, r.window_start) for r in windows})
    assert any(r.activity_id is None for r in windows)
    segments = features.activity_timeline(spark, sf_dir, folder).collect()
    covered = {(s.experiment_id, n) for s in segments for n in range(s.start_sample, s.end_sample + 1)}
    assert sum(s.end_sample - s.start_sample + 1 for s in segments) == len(covered)
    assert covered == {(w.experiment_id, n) for w in windows for n in range(w.window_start, w.window_end + 1)}


def test_timeline_joins_touching_windows_of_one_class(spark):
    # Made-up windows and labels.
    starts = zip((1, 65, 129, 321), (5, 5, 4, 4))
    windows = spark.createDataFrame([(1, s, s + 127, c, f"n{c}") for s, c in starts], "experiment_id long, window_start long, window_end long, predicted_id int, predicted_name string")
    labels = spark.createDataFrame([(1, n, 5) for n in range(100, 350)] + [(2, 1, 5)], "experiment_id long, sample_no long, activity_id int")
    got = sorted(tuple(r) for r in features.activity_segments_of(windows, labels).collect())
    assert got == [(1, 1, 128, 5, "n5", 2.56, 29, 29), (1, 129, 256, 4, "n4", 2.56, 128, 0), (1, 321, 448, 4, "n4", 2.56, 29, 0)]
