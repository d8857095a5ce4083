"""Statistics of array columns, written with Spark's array functions so they run
inside the JVM next to the data. Each takes and returns Columns.

Statistics that need a per-row scalar first (a mean, a median, a sum) never
mention it inside a lambda: the optimizer may inline the scalar's definition
there and evaluate it once per element. The scalar is instead repeated into an
array outside the lambda (:func:`beside`) and zipped with the values, so it is
evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_null(v: Column) -> Column:
    """True when the array has a NULL element."""
    return F.exists(v, lambda x: x.isNull())


def total(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)


def mean(v: Column) -> Column:
    return total(v) / F.size(v)


def beside(v: Column, scalar: Column) -> Column:
    """``scalar`` repeated once per element of ``v``."""
    return F.array_repeat(scalar, F.size(v))


def deviations(v: Column, centre: Column) -> Column:
    """Element-wise v - centre."""
    return F.zip_with(v, beside(v, centre), lambda x, c: x - c)


def sum_squares_about(v: Column, centre: Column) -> Column:
    return F.aggregate(deviations(v, centre), F.lit(0.0), lambda acc, d: acc + d * d)


def sample_std(v: Column, centre: Column) -> Column:
    """Sample standard deviation (divisor n - 1) about a precomputed mean."""
    return F.when(F.size(v) > 1, F.sqrt(sum_squares_about(v, centre) / (F.size(v) - 1)))


def energy(v: Column) -> Column:
    """Mean of the squared values."""
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x) / F.size(v)


def quantile_sorted(s: Column, q: float) -> Column:
    """Quantile ``q`` of an ascending array: position (n - 1) q, linear
    interpolation between neighbours."""
    n = F.size(s)
    pos = (n - 1).cast("double") * F.lit(q)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    low = F.element_at(s, lo + 1)
    high = F.element_at(s, F.least(lo + 2, n))
    return low + frac * (high - low)


def median(v: Column) -> Column:
    return quantile_sorted(F.sort_array(v), 0.5)


def iqr(v: Column) -> Column:
    s = F.sort_array(v)
    return quantile_sorted(s, 0.75) - quantile_sorted(s, 0.25)


def mad(v: Column, centre: Column) -> Column:
    """Median absolute deviation from a precomputed median, unscaled."""
    return median(F.transform(deviations(v, centre), lambda d: F.abs(d)))


def abs_total(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.abs(x))


def entropy(v: Column, abs_sum: Column) -> Column:
    """Shannon entropy (natural log) of |v| / sum|v|, skipping zeros; NULL when
    all values are 0."""
    shares = F.zip_with(v, beside(v, abs_sum), lambda x, s: F.abs(x) / s)
    plogp = F.aggregate(
        shares, F.lit(0.0), lambda acc, p: acc + F.when(p > 0, p * F.log(p)).otherwise(F.lit(0.0))
    )
    return F.when(abs_sum > 0, -plogp)


def pearson(x: Column, y: Column, mx: Column, my: Column) -> Column:
    """Pearson correlation of two equal-length arrays about precomputed means;
    NULL when either is constant or has a NULL element."""
    dx, dy = deviations(x, mx), deviations(y, my)
    cov = F.aggregate(F.zip_with(dx, dy, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    r = cov / F.sqrt(sum_squares_about(x, mx) * sum_squares_about(y, my))
    # A constant such as 0.1 has a rounded mean, so its deviations need not be 0.
    varies = (F.array_max(x) > F.array_min(x)) & (F.array_max(y) > F.array_min(y))
    # greatest and least would skip a NULL.
    return F.when(varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def magnitude_area(x: Column, y: Column, z: Column) -> Column:
    """Mean over positions of |x| + |y| + |z|."""
    s = F.zip_with(F.zip_with(x, y, lambda a, b: F.abs(a) + F.abs(b)), z, lambda ab, c: ab + F.abs(c))
    return total(s) / F.size(x)
