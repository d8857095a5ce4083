"""Registered queries without a SQL statement, checked against direct
computations over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import data_root
from fieldlab.functions import window_features as wf
from fieldlab.functions.filters import GRAVITY_03HZ, LOWPASS_20HZ
from fieldlab.functions.spectral import burg
from fieldlab.plans import census_models, features, signals
from fieldlab.sources.tables import read_table

AXES = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def _direct(b, a, x):
    y = np.zeros(len(x))
    for n in range(len(x)):
        acc = sum(b[k] * x[n - k] for k in range(len(b)) if n - k >= 0)
        acc -= sum(a[k] * y[n - k] for k in range(1, len(a)) if n - k >= 0)
        y[n] = acc
    return y


def _samples(spark, folder):
    raw = read_table(spark, folder, "activity_samples").toPandas()
    return raw.drop_duplicates(["experiment_id", "sample_no"]).sort_values(["experiment_id", "sample_no"])


def test_lowpass_and_gravity_split_follow_the_recurrence(spark, folder):
    samples = _samples(spark, folder)
    low = signals.samples_lowpass(spark, folder).toPandas().sort_values(["experiment_id", "sample_no"])
    split = signals.samples_gravity_split(spark, folder).toPandas().sort_values(["experiment_id", "sample_no"])
    assert len(low) == len(samples) == len(split)
    for exp, part in samples.groupby("experiment_id"):
        mine = low[low.experiment_id == exp]
        grav = split[split.experiment_id == exp]
        for a in AXES:
            x = part[a].fillna(0.0).to_numpy()
            assert np.allclose(mine[a].to_numpy(), _direct(LOWPASS_20HZ.b, LOWPASS_20HZ.a, x), atol=1e-9)
        for axis in "xyz":
            x = part[f"acc_{axis}"].to_numpy()
            g = _direct(GRAVITY_03HZ.b, GRAVITY_03HZ.a, np.nan_to_num(x))
            assert np.allclose(grav[f"gravity_{axis}"].to_numpy(), g, atol=1e-9)
            body = grav[f"body_{axis}"].to_numpy()
            ok = ~np.isnan(x)
            assert np.allclose(body[ok] + g[ok], x[ok], atol=1e-12)
            assert np.isnan(body[~ok].astype(float)).all()


def test_window_autoregression_matches_numpy(spark, folder):
    windows = signals._windows(spark, folder).toPandas()
    got = {(r.experiment_id, r.window_start, r.axis): r.ar_coefficients
           for r in signals.window_autoregression(spark, folder).collect()}
    for a in ("acc_x", "gyro_y"):
        for e, w, v in zip(windows.experiment_id, windows.window_start, windows[a]):
            arr = np.asarray(v, dtype=float)
            if np.isnan(arr).any():
                assert got[(e, w, a)] is None
            else:
                assert np.allclose(got[(e, w, a)], burg(arr[None, :], 4)[0], atol=1e-9)


def test_gravity_angles_match_numpy(spark, folder):
    windows = features.motion_windows(spark, folder).toPandas()
    signals_np = {c: np.vstack([np.asarray(v, dtype=float) for v in windows[c]]) for c in wf.MOTION_COLUMNS}
    want = wf.angles(signals_np)
    got = {(r.experiment_id, r.window_start): r for r in signals.window_gravity_angles(spark, folder).collect()}
    for i, (e, w) in enumerate(zip(windows.experiment_id, windows.window_start)):
        row = got[(e, w)]
        for j, v in enumerate(row[2:]):
            if np.isnan(want[j][i]):
                assert v is None
            else:
                assert v == pytest.approx(want[j][i], abs=1e-9)


def test_cross_validation_laws(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = census_models.census_cross_validation(spark, folder).collect()
    assert sorted(r.reg_param for r in rows) == [0.01, 0.5]
    assert all(r.fold_count == 5 and 0 <= r.mean_auc <= 1 for r in rows)
    best = max(rows, key=lambda r: (r.mean_auc, -r.reg_param))
    assert [r.reg_param for r in rows if r.is_best] == [best.reg_param]
    split = census_models.labelled_split(spark, folder)
    folds = split.where("split = 'train'").groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    report = census_models.census_income_classifier(spark, folder).collect()
    assert [r.model for r in sorted(report, key=lambda r: r.model)] == ["base", "tuned"]
    assert all(0 <= r.accuracy <= 1 and 0 <= r.area_under_roc <= 1 for r in report)
