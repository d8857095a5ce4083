"""The batched 561-feature computation agrees with the per-statistic Spark
queries, follows the catalogue's order, and feeds the activity tree."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_root
from fieldlab.functions import window_features as wf
from fieldlab.plans import features, signals
from fieldlab.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def test_feature_names_follow_catalogue(spark, sf01):
    catalogue = [r.name.strip() for r in read_table(spark, sf01, "feature_names").orderBy("feature_no").collect()]
    assert wf.feature_names() == catalogue


def _by_key(df):
    return {(r.experiment_id, r.window_start, r.axis): r for r in df.collect()}


def test_numpy_statistics_match_spark_columns(spark, sf01):
    windows = signals._windows(spark, sf01).toPandas()
    moments = _by_key(signals.window_moments(spark, sf01))
    spreads = _by_key(signals.window_mad_iqr(spark, sf01))
    entropy = _by_key(signals.window_entropy(spark, sf01))
    shape = _by_key(signals.spectral_shape(spark, sf01))
    peaks = _by_key(signals.spectral_peak_mean_freq(spark, sf01))
    checked = 0
    for axis in ("acc_x", "gyro_z"):
        m = np.vstack([np.asarray(v, dtype=float) for v in windows[axis]])
        basic = wf._basic(m)
        spec = wf._spectral(np.abs(np.fft.rfft(m, axis=1))[:, :64], 50.0 / 128)
        for i, (e, w) in enumerate(zip(windows.experiment_id, windows.window_start)):
            if np.isnan(m[i]).any():
                continue
            key = (e, w, axis)
            assert basic["mean"][i] == pytest.approx(moments[key].mean)
            assert basic["std"][i] == pytest.approx(moments[key].std)
            assert basic["energy"][i] == pytest.approx(moments[key].energy)
            assert basic["mad"][i] == pytest.approx(spreads[key].mad)
            assert basic["iqr"][i] == pytest.approx(spreads[key].iqr)
            assert basic["entropy"][i] == pytest.approx(entropy[key].entropy)
            assert spec["skewness"][i] == pytest.approx(shape[key].skewness)
            assert spec["kurtosis"][i] == pytest.approx(shape[key].kurtosis)
            assert spec["max_inds"][i] == peaks[key].peak_bin
            assert spec["mean_freq"][i] == pytest.approx(peaks[key].mean_freq_hz)
            checked += 1
    assert checked > 0


def test_extraction_shapes_and_tree(spark, sf01):
    rows = features.activity_feature_extraction(spark, sf01).collect()
    windows = signals._windows(spark, sf01).count()
    assert len(rows) == windows
    assert all(len(r.features) == 561 and np.isfinite(r.features).all() for r in rows)
    report = features.activity_tree_on_raw_samples(spark, sf01).collect()[0]
    assert report.train_rows + report.test_rows == windows
    assert report.depth <= 5


def test_gravity_angles_in_range(spark, sf01):
    for r in signals.window_gravity_angles(spark, sf01).collect():
        for v in r[2:]:
            assert v is None or 0.0 <= v <= np.pi


def test_features_are_computed_for_few_windows_at_once():
    n = 2 * features.WINDOWS_TOGETHER + 3
    signals = {c: np.random.default_rng(i).normal(size=(n, 128)) for i, c in enumerate(wf.MOTION_COLUMNS)}
    signals["body_x"][1, 5] = np.nan
    windows = {c: pa.array([[None if np.isnan(x) else x for x in row] for row in m]) for c, m in signals.items()}
    parts = list(features._batch_features(iter([pa.RecordBatch.from_pydict({"window_start": pa.array(range(n))} | windows)])))
    assert max(p.num_rows for p in parts) <= features.WINDOWS_TOGETHER
    assert [i for p in parts for i in p["window_start"].to_pylist()] == list(range(n))
    got = np.vstack([np.array(p["features"].to_pylist()) for p in parts])
    np.testing.assert_allclose(got, wf.feature_matrix(signals), rtol=1e-9, atol=1e-9)
