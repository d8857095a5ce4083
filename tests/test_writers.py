"""Jobs return what they write, and their other outputs can be read back."""

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel
from pyspark.sql import functions as F

from conftest import rows_of
from fieldlab.operators import linear
from fieldlab.plans import activity, activity_models, census, census_models, sensors, transfers
from fieldlab.session import discard, materialize, scratch_dir


@pytest.mark.parametrize("job", [
    sensors.thermistor_temperature, sensors.sound_peak_alerts, transfers.missing_frames, transfers.frame_validation,
    transfers.reassemble_files, activity.activity_windowing,
])
def test_jobs_return_what_they_write(spark, sf_dir, job):
    folder = scratch_dir(spark, "written")
    returned = job(spark, sf_dir, folder)
    assert returned.count() == spark.read.parquet(folder).count() > 0


def test_receive_report_writes_breaks_and_resend_list(spark, sf_dir):
    folder = scratch_dir(spark, "receive")
    report = transfers.transfer_receive_report(spark, sf_dir, folder)
    sums = report.agg(F.sum("breaks"), F.sum("missing_count")).first()
    breaks, resend = (spark.read.parquet(f"{folder}/{t}") for t in ("breaks", "resend"))
    assert tuple(sums) == (breaks.count(), resend.count())
    assert rows_of(breaks.toPandas()) == rows_of(transfers.sequence_breaks(spark, sf_dir).toPandas())


def test_census_records_set_aside_are_written(spark, sf_dir):
    folder = scratch_dir(spark, "census")
    kept = census.census_clean(spark, sf_dir, folder).count()
    aside = spark.read.parquet(f"{folder}/quarantine")
    assert kept + aside.count() == census.records(spark, sf_dir).count()
    assert aside.where("reason is null").isEmpty()


def test_points_are_written_only_if_every_label_has_features(spark, sf_dir, tmp_path):
    folder = scratch_dir(spark, "points")
    points = activity.window_training_points(spark, sf_dir, folder)
    lines = spark.read.text(folder).groupBy("split").count().collect()
    assert sorted(map(tuple, lines)) == sorted(map(tuple, points.groupBy("split").count().collect()))
    # A label without a feature row fails the job, and there is no output.
    spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "window_id long, subject_id int, activity_id int").write.parquet(f"{tmp_path}/window_labels.parquet")
    spark.createDataFrame([(1, [0.5])], "window_id long, features array<float>").write.parquet(f"{tmp_path}/window_features.parquet")
    with pytest.raises(ValueError):
        activity.window_training_points(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_fitted_models_are_saved(spark, sf_dir):
    tree, weights, best, folds = (scratch_dir(spark, n) for n in ("tree", "weights", "best", "folds"))
    report = activity_models.activity_tree_classifier(spark, sf_dir, tree).first()
    assert DecisionTreeClassificationModel.load(f"{tree}/model").numNodes == report.node_count == spark.read.parquet(f"{tree}/rules").count()
    tested = activity_models.activity_linear_regression(spark, sf_dir, weights).first().test_rows
    assert spark.read.parquet(f"{weights}/predictions").count() == tested == report.test_rows
    assert spark.read.parquet(f"{weights}/weights").count() == activity.FEATURE_COUNT
    found = census_models.census_best_model(spark, sf_dir, best).first()
    assert LogisticRegressionModel.load(best).getRegParam() == found.reg_param
    census_models.census_cross_validation(spark, sf_dir, folds)
    assert spark.read.parquet(folds).select("fold").distinct().count() == 5


def test_no_task_merges_many_factors(spark, monkeypatch):
    merged = linear._merge_factors
    points = spark.range(500).repartition(70).selectExpr("array(double(id % 7), double(id % 5)) x", "2.0 * (id % 7) - (id % 5) y")

    def few(factors):
        assert len(factors) <= linear.FAN_IN
        return merged(factors)

    monkeypatch.setattr(linear, "_merge_factors", few)
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small, "false")
    factor = linear.qr_factor(points, "x", "y", 2)
    spark.conf.unset(merge_small)
    assert factor.n == 500
    assert linear.least_squares(factor, 2) == pytest.approx([2.0, -1.0])


def test_discarded_tables_leave_no_files(spark):
    table = materialize(spark.range(3), "passing")
    path = table.inputFiles()[0].removeprefix("file://")
    discard(table, spark.range(1))
    with pytest.raises(FileNotFoundError):
        open(path)
