"""Filters, autoregression and window helpers against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlab.functions.filters import (
    GRAVITY_03HZ,
    GRAVITY_03HZ_A,
    GRAVITY_03HZ_B,
    LOWPASS_20HZ,
    LOWPASS_20HZ_A,
    LOWPASS_20HZ_B,
    butterworth_lowpass,
)
from fieldlab.functions.spectral import burg
from fieldlab.functions import arrays as A
from fieldlab.operators.signals import apply_filters, running_median3

AXES = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"]
SCHEMA = "experiment_id long, sample_no long, " + ", ".join(f"{a} double" for a in AXES)


def _direct(b, a, x):
    y = np.zeros(len(x))
    for n in range(len(x)):
        acc = sum(b[k] * x[n - k] for k in range(len(b)) if n - k >= 0)
        acc -= sum(a[k] * y[n - k] for k in range(1, len(a)) if n - k >= 0)
        y[n] = acc
    return y


def test_butterworth_design_matches_constants():
    for (b, a), (cut) in [((LOWPASS_20HZ_B, LOWPASS_20HZ_A), 20.0), ((GRAVITY_03HZ_B, GRAVITY_03HZ_A), 0.3)]:
        db, da = butterworth_lowpass(3, cut, 50.0)
        assert np.allclose(db, b, rtol=1e-9, atol=1e-15)
        assert np.allclose(da, a, rtol=1e-9)


def _recordings(spark, rng):
    rows, series = [], {}
    for exp, n in ((1, 700), (2, 90), (3, 1)):
        nos = np.sort(rng.choice(np.arange(1, 3 * n), size=n, replace=False))
        vals = rng.normal(size=(n, 6))
        vals[rng.random(size=(n, 6)) < 0.03] = np.nan
        series[exp] = (nos, vals)
        for i in range(n):
            rows.append((exp, int(nos[i]), *[None if np.isnan(v) else float(v) for v in vals[i]]))
    rows += rows[:5]  # repeated samples count once
    return spark.createDataFrame(rows, SCHEMA), series


def test_chunked_filters_equal_direct_recurrence(spark):
    df, series = _recordings(spark, np.random.default_rng(3))
    specs = [(LOWPASS_20HZ, a, "lp_" + a) for a in AXES] + [(GRAVITY_03HZ, "acc_x", "g_x")]
    got = apply_filters(df, specs, chunk=37).toPandas()
    for exp, (nos, vals) in series.items():
        part = got[got.experiment_id == exp].sort_values("sample_no")
        assert part.sample_no.tolist() == nos.tolist()
        x = np.nan_to_num(vals, nan=0.0)
        for j, a in enumerate(AXES):
            assert np.allclose(part["lp_" + a], _direct(LOWPASS_20HZ.b, LOWPASS_20HZ.a, x[:, j]), atol=1e-9)
        assert np.allclose(part["g_x"], _direct(GRAVITY_03HZ.b, GRAVITY_03HZ.a, x[:, 0]), atol=1e-9)


def test_running_median_by_sample_number(spark):
    df, series = _recordings(spark, np.random.default_rng(5))
    got = running_median3(df, width=16).toPandas()
    for exp, (nos, vals) in series.items():
        part = got[got.experiment_id == exp].sort_values("sample_no")
        pos = {int(s): i for i, s in enumerate(nos)}
        for s, row in zip(part.sample_no, part.itertuples()):
            near = [pos[t] for t in (s - 1, s, s + 1) if t in pos]
            for j, a in enumerate(AXES):
                vs = [vals[i, j] for i in near if not np.isnan(vals[i, j])]
                want = np.median(vs) if vs else np.nan
                got_v = getattr(row, a)
                assert (np.isnan(want) and (got_v is None or np.isnan(got_v))) or got_v == pytest.approx(want)


def test_burg_matches_least_squares_on_planted_process():
    rng = np.random.default_rng(2)
    x = np.zeros(20000)
    e = rng.normal(size=20000)
    for t in range(2, 20000):
        x[t] = 0.75 * x[t - 1] - 0.5 * x[t - 2] + e[t]
    coef = burg(np.vstack([x, x[::-1]]), 2)
    lsq = -np.linalg.lstsq(np.column_stack([x[1:-1], x[:-2]]), x[2:], rcond=None)[0]
    assert np.allclose(coef[0], lsq, atol=1e-3)
    assert np.allclose(coef[0], [-0.75, 0.5], atol=0.03)
    four = burg(x[None, :], 4)[0]
    assert abs(four[2]) < 0.03 and abs(four[3]) < 0.03


def test_array_statistics_worked_example(spark):
    df = spark.createDataFrame([([1.0, 2.0, 4.0, 9.0],)], "v array<double>")
    med = A.median(F.col("v"))
    row = df.select(A.mad(F.col("v"), med).alias("mad"), A.iqr(F.col("v")).alias("iqr")).collect()[0]
    assert (row.mad, row.iqr) == (1.5, 3.5)
