"""The 561 window features computed for a batch of windows at once.

Input is one (windows x 128) matrix per motion signal; every statistic is a
vectorised NumPy reduction along the window axis, so a batch of thousands of
windows costs a few matrix passes. The definitions are the same as those of
the per-statistic Spark columns in :mod:`fieldlab.functions.arrays` and
:mod:`fieldlab.operators.signals`, which the tests compare against.
"""

from __future__ import annotations

import numpy as np

from fieldlab.functions.spectral import burg, magnitudes

XYZ = ("x", "y", "z")
TIME_SIGNALS = [
    ("t_body_acc", "body"),
    ("t_gravity_acc", "gravity"),
    ("t_body_acc_jerk", "body_jerk"),
    ("t_body_gyro", "gyro"),
    ("t_body_gyro_jerk", "gyro_jerk"),
]
FREQ_SIGNALS = [("f_body_acc", "body"), ("f_body_acc_jerk", "body_jerk"), ("f_body_gyro", "gyro")]
FREQ_MAGNITUDES = [
    ("f_body_acc_mag", "body"),
    ("f_body_acc_jerk_mag", "body_jerk"),
    ("f_body_gyro_mag", "gyro"),
    ("f_body_gyro_jerk_mag", "gyro_jerk"),
]
MOTION_COLUMNS = [f"{p}_{a}" for _, p in TIME_SIGNALS for a in XYZ]
# Frequency bands over bins 0..63 as (first, last): eight of 8, four of 16, two of 24.
BANDS = [(8 * i, 8 * i + 7) for i in range(8)] + [(16 * i, 16 * i + 15) for i in range(4)] + [(0, 23), (24, 47)]
SPECTRUM_BINS = 64
AR_ORDER = 4
ANGLE_NAMES = [
    "angle(t_body_acc_mean,gravity)",
    "angle(t_body_acc_jerk_mean,gravity_mean)",
    "angle(t_body_gyro_mean,gravity_mean)",
    "angle(t_body_gyro_jerk_mean,gravity_mean)",
    "angle(x,gravity_mean)",
    "angle(y,gravity_mean)",
    "angle(z,gravity_mean)",
]


def _basic(m: np.ndarray) -> dict[str, np.ndarray]:
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = m.mean(axis=1)
        med = np.median(m, axis=1)
        q75, q25 = np.percentile(m, [75, 25], axis=1)
        a = np.abs(m)
        s = a.sum(axis=1)
        p = a / s[:, None]
        plogp = np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0)), 0.0)
        return {
            "mean": mean,
            "std": m.std(axis=1, ddof=1),
            "mad": np.median(np.abs(m - med[:, None]), axis=1),
            "max": m.max(axis=1),
            "min": m.min(axis=1),
            "energy": (m * m).mean(axis=1),
            "iqr": q75 - q25,
            "entropy": np.where(s > 0, -plogp.sum(axis=1), np.nan),
        }


def _corr(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    dx = x - x.mean(axis=1, keepdims=True)
    dy = y - y.mean(axis=1, keepdims=True)
    vx, vy = (dx * dx).sum(axis=1), (dy * dy).sum(axis=1)
    flat = (x.max(axis=1) == x.min(axis=1)) | (y.max(axis=1) == y.min(axis=1))
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.clip((dx * dy).sum(axis=1) / np.sqrt(vx * vy), -1.0, 1.0)
    return np.where(flat, np.nan, r)


def _spectral(m: np.ndarray, hz_per_bin: float) -> dict[str, np.ndarray]:
    k = np.arange(m.shape[1])
    total = m.sum(axis=1)
    mu = m.mean(axis=1, keepdims=True)
    d = m - mu
    m2, m3, m4 = (d ** 2).mean(axis=1), (d ** 3).mean(axis=1), (d ** 4).mean(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return {
            "max_inds": np.argmax(m, axis=1).astype(float),
            "mean_freq": np.where(total > 0, (m * k).sum(axis=1) * hz_per_bin / total, np.nan),
            "skewness": np.where(m2 > 0, m3 / m2 ** 1.5, np.nan),
            "kurtosis": np.where(m2 > 0, m4 / (m2 * m2) - 3, np.nan),
            "bands": np.column_stack([(m[:, lo:hi + 1] ** 2).mean(axis=1) for lo, hi in BANDS]),
        }


def _three_axis(name, mats, freq, hz, out):
    stats = [_basic(m) for m in mats]
    for stat in ("mean", "std", "mad", "max", "min"):
        for a, s in zip(XYZ, stats):
            out.append((f"{name}-{stat}-{a}", s[stat]))
    out.append((f"{name}-sma", (np.abs(mats[0]) + np.abs(mats[1]) + np.abs(mats[2])).mean(axis=1)))
    for stat in ("energy", "iqr", "entropy"):
        for a, s in zip(XYZ, stats):
            out.append((f"{name}-{stat}-{a}", s[stat]))
    if not freq:
        for a, m in zip(XYZ, mats):
            coef = burg(m, AR_ORDER)
            for j in range(AR_ORDER):
                out.append((f"{name}-ar_coeff-{a},{j + 1}", coef[:, j]))
        for (i, ai), (j, aj) in (((0, "x"), (1, "y")), ((0, "x"), (2, "z")), ((1, "y"), (2, "z"))):
            out.append((f"{name}-correlation-{ai},{aj}", _corr(mats[i], mats[j])))
        return
    spec = [_spectral(m, hz) for m in mats]
    for key in ("max_inds", "mean_freq"):
        for a, s in zip(XYZ, spec):
            out.append((f"{name}-{key}-{a}", s[key]))
    for a, s in zip(XYZ, spec):
        out.append((f"{name}-skewness-{a}", s["skewness"]))
        out.append((f"{name}-kurtosis-{a}", s["kurtosis"]))
    for s in spec:
        for i, (lo, hi) in enumerate(BANDS):
            out.append((f"{name}-bands_energy-{lo + 1},{hi + 1}", s["bands"][:, i]))


def _magnitude(name, m, freq, hz, out):
    s = _basic(m)
    for stat in ("mean", "std", "mad", "max", "min"):
        out.append((f"{name}-{stat}", s[stat]))
    out.append((f"{name}-sma", np.abs(m).mean(axis=1)))
    for stat in ("energy", "iqr", "entropy"):
        out.append((f"{name}-{stat}", s[stat]))
    if not freq:
        coef = burg(m, AR_ORDER)
        for j in range(AR_ORDER):
            out.append((f"{name}-ar_coeff{j + 1}", coef[:, j]))
        return
    sp = _spectral(m, hz)
    for key in ("max_inds", "mean_freq", "skewness", "kurtosis"):
        out.append((f"{name}-{key}", sp[key]))


def _angle(u: list[np.ndarray], v: list[np.ndarray]) -> np.ndarray:
    dot = sum(a * b for a, b in zip(u, v))
    nu = np.sqrt(sum(a * a for a in u))
    nv = np.sqrt(sum(b * b for b in v))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where((nu > 0) & (nv > 0), np.arccos(np.clip(dot / (nu * nv), -1.0, 1.0)), np.nan)


def angles(signals: dict[str, np.ndarray]) -> list[np.ndarray]:
    """The seven gravity angles of each window, in radians."""
    def means(prefix):
        return [signals[f"{prefix}_{a}"].mean(axis=1) for a in XYZ]

    g = means("gravity")
    n = g[0].shape[0]
    one, zero = np.ones(n), np.zeros(n)
    return [
        _angle(means("body"), g), _angle(means("body_jerk"), g), _angle(means("gyro"), g),
        _angle(means("gyro_jerk"), g), _angle([one, zero, zero], g), _angle([zero, one, zero], g),
        _angle([zero, zero, one], g),
    ]


def compute(signals: dict[str, np.ndarray], rate_hz: float = 50.0) -> list[tuple[str, np.ndarray]]:
    """(name, values) for all 561 features, in catalogue order."""
    window = signals[MOTION_COLUMNS[0]].shape[1]
    hz = rate_hz / window
    mags = {p: np.sqrt(sum(signals[f"{p}_{a}"] ** 2 for a in XYZ)) for _, p in TIME_SIGNALS}
    out: list[tuple[str, np.ndarray]] = []
    for name, p in TIME_SIGNALS:
        _three_axis(name, [signals[f"{p}_{a}"] for a in XYZ], False, hz, out)
    for name, p in TIME_SIGNALS:
        _magnitude(name + "_mag", mags[p], False, hz, out)
    for name, p in FREQ_SIGNALS:
        spectra = [magnitudes(signals[f"{p}_{a}"], SPECTRUM_BINS) for a in XYZ]
        _three_axis(name, spectra, True, hz, out)
    for name, p in FREQ_MAGNITUDES:
        _magnitude(name, magnitudes(mags[p], SPECTRUM_BINS), True, hz, out)
    out.extend(zip(ANGLE_NAMES, angles(signals)))
    return out


def feature_matrix(signals: dict[str, np.ndarray]) -> np.ndarray:
    """(windows x 561) features; undefined values become 0."""
    values = np.column_stack([v for _, v in compute(signals)])
    return np.nan_to_num(values, nan=0.0, posinf=0.0, neginf=0.0)


def feature_names() -> list[str]:
    one = {c: np.linspace(0.0, 1.0, 128)[None, :] * (i + 1) for i, c in enumerate(MOTION_COLUMNS)}
    return [n for n, _ in compute(one)]
