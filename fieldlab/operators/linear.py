"""No-intercept least squares over a distributed table of points.

Each task reduces its rows of [X | y] to the triangular factor R of a QR
decomposition (tall-skinny QR). While there are more factors than the driver may take,
each task merges `FAN_IN` of them into one. Only the (p + 1) x (p + 1) factor reaches the driver: it
holds everything the least-squares solution and the gradient descent need,
since [X | y]' [X | y] = R' R.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlab.session import discard, materialize

_R_SCHEMA = T.StructType(
    [
        T.StructField("r", T.ArrayType(T.DoubleType())),
        T.StructField("rows", T.LongType()),
        T.StructField("cols", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

#: Factors that one task, or at the end the driver, merges at once.
FAN_IN = 8


def _qr_r(a: np.ndarray) -> np.ndarray:
    return np.linalg.qr(a, mode="r")


def _partition_factor(width: int):
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack([np.asarray(v, dtype=float) for v in pdf["_x"]])
            a = np.column_stack([x, pdf["_y"].to_numpy(dtype=float)])
            r = _qr_r(np.vstack([r, a]))
            n += len(pdf)
        yield pd.DataFrame({"r": [r.ravel().tolist()], "rows": [r.shape[0]], "cols": [width], "n": [n]})

    return reduce


def _stacked(factors: pd.DataFrame) -> np.ndarray:
    return np.vstack([np.asarray(r, dtype=float).reshape(rows, cols) for r, rows, cols in zip(factors["r"], factors["rows"], factors["cols"])])


def _merge_factors(factors: pd.DataFrame) -> pd.DataFrame:
    """One factor for a few of them."""
    r = _qr_r(_stacked(factors))
    return pd.DataFrame({"r": [r.ravel().tolist()], "rows": [r.shape[0]], "cols": [r.shape[1]], "n": [factors["n"].sum()]})


@dataclass
class Factor:
    """R of [X | y] and the number of rows n."""

    r: np.ndarray
    n: int

    @property
    def rx(self) -> np.ndarray:
        return self.r[:, :-1]

    @property
    def ry(self) -> np.ndarray:
        return self.r[:, -1]


def qr_factor(points: DataFrame, features: str, label: str, dims: int) -> Factor:
    """The R factor of [X | y] over all rows of ``points``.

    Each partition is factored where it lies; only the small factors are shuffled.
    """
    width = dims + 1
    parts = points.select(F.col(features).alias("_x"), F.col(label).cast("double").alias("_y")).mapInPandas(
        _partition_factor(width), _R_SCHEMA
    )
    parts = materialize(parts.where("n > 0").withColumn("part", F.spark_partition_id()), "factors")
    while parts.count() > FAN_IN:
        # Each factor's place among all is its place in order of the tasks that made them.
        places = parts.select("part", (F.row_number().over(Window.orderBy("part")) - 1).alias("place"))
        groups = parts.join(places, "part").groupBy(F.floor(F.col("place") / FAN_IN).alias("group"))
        merged = groups.applyInPandas(lambda key, factors: _merge_factors(factors).assign(part=key[0]), T.StructType([*_R_SCHEMA, T.StructField("part", T.LongType())]))
        before, parts = parts, materialize(merged, "factors")
        discard(before)
    factors = parts.toPandas()
    discard(parts)
    if factors.empty:
        return Factor(np.zeros((0, width)), 0)
    return Factor(_qr_r(_stacked(factors)), int(factors["n"].sum()))


def least_squares(factor: Factor, dims: int) -> np.ndarray:
    """Minimum-norm w minimising ||y - X w||; zeros when there are no rows."""
    if factor.n == 0 or factor.r.shape[0] == 0:
        return np.zeros(dims)
    return np.linalg.lstsq(factor.rx, factor.ry, rcond=None)[0]


def gradient_descent(factor: Factor, dims: int, step: float, iterations: int = 100,
                     tolerance: float = 0.001) -> tuple[np.ndarray, int]:
    """Full-batch descent from w = 0 with step ``step / sqrt(t)`` at iteration t:
    w <- w - step_t * X'(X w - y) / n. From t = 2 on, stop after an iteration
    whose change is below ``tolerance * max(||w||, 1)``."""
    w = np.zeros(dims)
    if factor.n == 0:
        return w, 0
    gram = factor.rx.T @ factor.rx
    xty = factor.rx.T @ factor.ry
    t = 0
    for t in range(1, iterations + 1):
        new = w - (step / np.sqrt(t)) * (gram @ w - xty) / factor.n
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < tolerance * max(np.linalg.norm(w), 1.0):
            break
    return w, t


def dot_with(features: Column, weights: np.ndarray) -> Column:
    """Dot product of an array column with fixed weights, inside the JVM."""
    lit = F.array(*[F.lit(float(w)) for w in weights])
    return F.aggregate(F.zip_with(features, lit, lambda x, w: x * w), F.lit(0.0), lambda acc, t: acc + t)
