"""Plan checks: no Cartesian products, nested-loop joins or row-at-a-time
Python in the jobs, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from fieldlab.plans import activity, census, features, sensors, signals, transfers

QUERIES = [
    sensors.block_averages, sensors.thermistor_temperature, sensors.record_peaks,
    sensors.sound_peak_alerts, sensors.device_read_quality, transfers.transfer_receive_report,
    transfers.sequence_breaks, transfers.still_missing_after_resend, transfers.reassemble_files,
    transfers.frame_validation, census.census_feature_vectors, census.census_feature_auc,
    census.census_drop_rare_countries, activity.activity_windowing, activity.label_samples,
    signals.samples_median_filter, signals.samples_jerk, signals.samples_lowpass,
    signals.window_spectrum, features.activity_feature_extraction,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_forbidden_operators(spark, query):
    plan = _plan(query(spark, os.path.join(data_root(), "sf0.01")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_filter_and_projection_reach_the_scan(spark):
    df = census.census_age_over_40_count(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,40)]" in plan
    assert "ReadSchema: struct<age:bigint>" in plan


def test_sensor_scan_reads_only_needed_columns(spark):
    df = sensors.block_averages(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(level)" in plan
