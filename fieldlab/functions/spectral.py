"""Arrow-batched helpers for window signals: magnitude spectra and Burg
autoregression. Each call receives a batch of windows and works on them as one
NumPy matrix; Spark decides which windows each task sees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ARRAY = T.ArrayType(T.DoubleType())


def _matrix(series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Stack equal-length arrays into a matrix; also return which rows were
    complete (not NULL, no NULL or NaN element, same length as the first)."""
    ok = np.zeros(len(series), dtype=bool)
    rows = []
    width = None
    for i, v in enumerate(series):
        if v is None:
            continue
        arr = np.asarray(v, dtype=float)
        if width is None:
            width = arr.shape[0]
        if arr.shape[0] == width and not np.isnan(arr).any():
            ok[i] = True
            rows.append(arr)
    mat = np.vstack(rows) if rows else np.zeros((0, width or 0))
    return mat, ok


def _unstack(values: np.ndarray, ok: np.ndarray) -> pd.Series:
    out = [None] * len(ok)
    for j, i in enumerate(np.flatnonzero(ok)):
        out[i] = values[j]
    return pd.Series(out, dtype=object)


def magnitudes(mat: np.ndarray, bins: int) -> np.ndarray:
    """Unscaled DFT moduli of each row, bins 0..bins-1, no taper."""
    return np.abs(np.fft.rfft(mat, axis=1))[:, :bins]


def spectrum_udf(bins: int = 64):
    """pandas UDF: array<double> window -> array<double> of ``bins`` magnitudes,
    NULL when the window has a NULL element."""

    @F.pandas_udf(_ARRAY)
    def spectrum(v: pd.Series) -> pd.Series:
        mat, ok = _matrix(v)
        return _unstack(magnitudes(mat, bins) if mat.shape[0] else mat, ok)

    return spectrum


def burg(mat: np.ndarray, order: int) -> np.ndarray:
    """Burg autoregression coefficients a[1..order] of each row, with the sign
    convention v[t] + sum_k a[k] v[t-k] = e[t]."""
    n = mat.shape[0]
    a = np.zeros((n, order + 1))
    a[:, 0] = 1.0
    f = mat[:, 1:].copy()
    b = mat[:, :-1].copy()
    for m in range(order):
        num = -2.0 * np.sum(f * b, axis=1)
        den = np.sum(f * f, axis=1) + np.sum(b * b, axis=1)
        k = np.divide(num, den, out=np.zeros(n), where=den > 0)
        prev = a.copy()
        for i in range(1, m + 2):
            a[:, i] = prev[:, i] + k * prev[:, m + 1 - i]
        f, b = (f + k[:, None] * b)[:, 1:], (b + k[:, None] * f)[:, :-1]
    return a[:, 1:]


def autoregression_udf(order: int = 4):
    """pandas UDF: array<double> window -> its ``order`` Burg coefficients."""

    @F.pandas_udf(_ARRAY)
    def ar(v: pd.Series) -> pd.Series:
        mat, ok = _matrix(v)
        return _unstack(burg(mat, order) if mat.shape[0] else mat, ok)

    return ar
