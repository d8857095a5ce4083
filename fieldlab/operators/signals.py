"""Inertial signal processing on Spark: per-sample filters and derivatives over
whole recordings, and per-window statistics, spectra and angles.

Recordings can be arbitrarily long and one may hold most of the samples, so no
step gathers a recording into one task: the running median works on ranges of
sample numbers with one-sample halos, the derivative uses the range-split
previous-row scan, and the recursive filters run chunk by chunk with the
inherited filter state carried over a small per-recording table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlab.functions import arrays as A
from fieldlab.functions.filters import LinearFilter
from fieldlab.functions.spectral import autoregression_udf, spectrum_udf
from fieldlab.functions.window_features import BANDS
from fieldlab.operators.intervals import AXES, distinct_samples
from fieldlab.operators.scan import DEFAULT_WIDTH, with_previous

KEY = ["experiment_id"]
ORDER = "sample_no"
SAMPLE_RATE_HZ = 50.0
SPECTRUM_BINS = 64
WINDOW_KEY = ["experiment_id", "window_start"]


def magnitudes(samples: DataFrame) -> DataFrame:
    """Euclidean magnitude of acceleration and rotation per distinct sample."""
    def norm(x, y, z):
        return F.sqrt(F.col(x) * F.col(x) + F.col(y) * F.col(y) + F.col(z) * F.col(z))

    return distinct_samples(samples).select(
        *KEY, ORDER, norm("acc_x", "acc_y", "acc_z").alias("acc_mag"),
        norm("gyro_x", "gyro_y", "gyro_z").alias("gyro_mag"),
    )


def backward_difference(df: DataFrame, columns: Sequence[str], rate_hz: float = SAMPLE_RATE_HZ,
                        width: int = DEFAULT_WIDTH) -> DataFrame:
    """Replace each column by (value - previous sample's value) * rate, per
    recording in sample order; 0 on the first sample, NULL when either is NULL."""
    stepped = with_previous(df, KEY, ORDER, list(columns), prefix="_p_", width=width)
    first = F.col("_p_" + ORDER).isNull()
    out = stepped
    for c in columns:
        out = out.withColumn(
            c,
            F.when(first, F.when(F.col(c).isNotNull(), F.lit(0.0)))
            .otherwise((F.col(c) - F.col("_p_" + c)) * F.lit(rate_hz)),
        )
    return out.drop(*[c for c in out.columns if c.startswith("_p_")])


def running_median3(samples: DataFrame, columns: Sequence[str] = AXES, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Centred running median of width three by sample number: the median of the
    non-NULL values at sample_no - 1, sample_no and sample_no + 1 that exist.

    Ranges of ``width`` sample numbers are processed separately; the first and
    last sample of each range are copied into the neighbouring range as context.
    """
    d = distinct_samples(samples).select(*KEY, ORDER, *columns)
    rng = F.floor(F.col(ORDER) / F.lit(width)).cast("long")
    own = d.withColumn("_r", rng).withColumn("_own", F.lit(True))
    pos = F.col(ORDER) - F.col("_r") * F.lit(width)
    after = own.where(pos == width - 1).withColumn("_r", F.col("_r") + 1).withColumn("_own", F.lit(False))
    before = own.where(pos == 0).withColumn("_r", F.col("_r") - 1).withColumn("_own", F.lit(False))
    frame = Window.partitionBy(*KEY, "_r").orderBy(ORDER).rangeBetween(-1, 1)
    both = own.unionByName(after).unionByName(before)
    near = both.select(*KEY, ORDER, "_own", *(F.sort_array(F.collect_list(c).over(frame)).alias(c) for c in columns))
    medians = [F.when(F.size(c) > 0, A.quantile_sorted(F.col(c), 0.5)).alias(c) for c in columns]
    return near.where("_own").select(*KEY, ORDER, *medians)


def _filter_specs(specs: Sequence[tuple[LinearFilter, str, str]]):
    filters = [f for f, _, _ in specs]
    sizes = [f.order for f in filters]
    return filters, sizes


def apply_filters(
    samples: DataFrame,
    specs: Sequence[tuple[LinearFilter, str, str]],
    keep: Sequence[str] = (),
    chunk: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Run causal IIR filters along each recording in sample order.

    ``specs`` lists (filter, input column, output column); NULL inputs count as
    0 and every filter starts from a zero state at the recording's first sample.
    Three passes keep each task bounded by ``chunk`` samples: (1) filter every
    chunk from a zero state and keep only its final state, (2) per recording,
    scan the chunk summaries to get each chunk's inherited state, and (3) filter
    every chunk again from that state. Repeated samples (exact copies) are
    dropped inside each chunk, which needs no shuffle of its own.
    """
    filters, sizes = _filter_specs(specs)
    inputs = [c for _, c, _ in specs]
    outputs = [o for _, _, o in specs]
    base = samples.select(*KEY, ORDER, *sorted(set(inputs) | set(keep)))
    ranged = base.withColumn("_c", F.floor(F.col(ORDER) / F.lit(chunk)).cast("long"))
    state_len = int(sum(sizes))

    def inputs_of(pdf: pd.DataFrame) -> list[np.ndarray]:
        return [np.nan_to_num(pdf[c].to_numpy(dtype=float, na_value=np.nan), nan=0.0) for c in inputs]

    summary_schema = T.StructType(
        [T.StructField(k, T.LongType()) for k in KEY]
        + [T.StructField("_c", T.LongType()), T.StructField("_n", T.LongType()),
           T.StructField("_s", T.ArrayType(T.DoubleType()))]
    )

    def zero_state_exit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(ORDER).sort_values(ORDER)
        states = [f.run(x)[1] for f, x in zip(filters, inputs_of(pdf))]
        row = {k: [pdf[k].iloc[0]] for k in KEY}
        row.update({"_c": [pdf["_c"].iloc[0]], "_n": [len(pdf)], "_s": [np.concatenate(states).tolist()]})
        return pd.DataFrame(row)

    summaries = ranged.groupBy(*KEY, "_c").applyInPandas(zero_state_exit, summary_schema)

    def inherited(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_c")
        entry = [f.zero_state() for f in filters]
        out = []
        for n, s in zip(pdf["_n"], pdf["_s"]):
            out.append(np.concatenate(entry).tolist())
            parts = np.split(np.asarray(s, dtype=float), np.cumsum(sizes)[:-1])
            entry = [f.advance(e, n) + z for f, e, z in zip(filters, entry, parts)]
        return pd.DataFrame({**{k: pdf[k].to_numpy() for k in KEY}, "_c": pdf["_c"].to_numpy(),
                             "_n": pdf["_n"].to_numpy(), "_s": out})

    entries = summaries.groupBy(*KEY).applyInPandas(inherited, summary_schema)

    out_fields = [T.StructField(k, T.LongType()) for k in KEY] + [T.StructField(ORDER, T.LongType())]
    out_fields += [f for f in base.schema.fields if f.name in keep and f.name not in KEY + [ORDER]]
    out_fields += [T.StructField(o, T.DoubleType()) for o in outputs]
    out_schema = T.StructType(out_fields)
    keep_cols = [f.name for f in out_fields if f.name not in outputs]

    def finish(pdf: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame({f.name: [] for f in out_fields})
        pdf = pdf.drop_duplicates(ORDER).sort_values(ORDER)
        s = np.zeros(state_len) if entry.empty else np.asarray(entry["_s"].iloc[0], dtype=float)
        parts = np.split(s, np.cumsum(sizes)[:-1])
        result = pdf[keep_cols].reset_index(drop=True)
        for f, x, e, o in zip(filters, inputs_of(pdf), parts, outputs):
            result[o] = f.run(x, e)[0]
        return result

    return (
        ranged.groupBy(*KEY, "_c")
        .cogroup(entries.groupBy(*KEY, "_c"))
        .applyInPandas(finish, out_schema)
    )


# ---- per-window statistics -------------------------------------------------


def axes_long(windows: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """One row per window and axis: (experiment_id, window_start, axis, v)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in axes])
    return windows.select(*WINDOW_KEY, F.explode(pairs).alias("_p")).select(
        *WINDOW_KEY, F.col("_p.axis").alias("axis"), F.col("_p.v").alias("v")
    )


def moments(long: DataFrame, v: str = "v") -> DataFrame:
    """Add mean, sample std, max, min and energy of the array ``v``; all NULL
    when it has a NULL element."""
    ok = ~A.has_null(F.col(v))
    with_mean = long.withColumn("mean", F.when(ok, A.mean(F.col(v))))
    return with_mean.select(
        "*",
        A.sample_std(F.col(v), F.col("mean")).alias("std"),
        F.when(ok, F.array_max(v)).alias("max"),
        F.when(ok, F.array_min(v)).alias("min"),
        F.when(ok, A.energy(F.col(v))).alias("energy"),
    )


def mad_iqr(long: DataFrame, v: str = "v") -> DataFrame:
    """Add the median absolute deviation and interquartile range of ``v``."""
    ok = ~A.has_null(F.col(v))
    ordered = long.withColumn("_s", F.when(ok, F.sort_array(v))).withColumn("_med", A.quantile_sorted(F.col("_s"), 0.5))
    away = F.transform(A.deviations(F.col(v), F.col("_med")), lambda d: F.abs(d))
    return ordered.withColumn("_d", F.when(ok, F.sort_array(away))).select(
        "*",
        A.quantile_sorted(F.col("_d"), 0.5).alias("mad"),
        (A.quantile_sorted(F.col("_s"), 0.75) - A.quantile_sorted(F.col("_s"), 0.25)).alias("iqr"),
    ).drop("_s", "_med", "_d")


def entropy(long: DataFrame, v: str = "v") -> DataFrame:
    """Add the Shannon entropy of the normalised absolute values of ``v``."""
    ok = ~A.has_null(F.col(v))
    with_sum = long.withColumn("_abs", F.when(ok, A.abs_total(F.col(v))))
    return with_sum.withColumn("entropy", A.entropy(F.col(v), F.col("_abs"))).drop("_abs")


def signal_magnitude_area(windows: DataFrame) -> DataFrame:
    """Per window, the mean of |x| + |y| + |z| for acceleration and rotation."""
    def sma(prefix):
        cols = [F.col(f"{prefix}_{a}") for a in "xyz"]
        ok = ~(A.has_null(cols[0]) | A.has_null(cols[1]) | A.has_null(cols[2]))
        return F.when(ok, A.magnitude_area(*cols))

    return windows.select(*WINDOW_KEY, sma("acc").alias("acc_sma"), sma("gyro").alias("gyro_sma"))


def axis_correlation(windows: DataFrame) -> DataFrame:
    """Per window and sensor, Pearson correlations of the x-y, x-z and y-z axes."""
    per_sensor = windows.select(
        *WINDOW_KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("sensor"), F.col(f"{s}_x").alias("x"),
                             F.col(f"{s}_y").alias("y"), F.col(f"{s}_z").alias("z"))
                    for s in ("acc", "gyro")
                ]
            )
        ).alias("_s"),
    ).select(*WINDOW_KEY, "_s.*")
    means = per_sensor.select(
        "*",
        *[F.when(~A.has_null(F.col(a)), A.mean(F.col(a))).alias(f"_m{a}") for a in "xyz"],
    )

    def corr(a, b):
        return A.pearson(F.col(a), F.col(b), F.col(f"_m{a}"), F.col(f"_m{b}"))

    return means.select(
        *WINDOW_KEY, "sensor", corr("x", "y").alias("corr_xy"), corr("x", "z").alias("corr_xz"),
        corr("y", "z").alias("corr_yz"),
    )


def spectrum(long: DataFrame, v: str = "v", bins: int = SPECTRUM_BINS, out: str = "magnitudes") -> DataFrame:
    """Add the unscaled magnitude spectrum (``bins`` bins) of ``v``."""
    return long.withColumn(out, spectrum_udf(bins)(F.col(v)))


def bin_hz(window_size: int = 128, rate_hz: float = SAMPLE_RATE_HZ) -> float:
    return rate_hz / window_size


def peak_and_mean_frequency(spectra: DataFrame, m: str = "magnitudes", hz_per_bin: float = bin_hz()) -> DataFrame:
    """Add the 0-based strongest bin (lowest on a tie) and the magnitude-weighted
    mean frequency in Hz (NULL when all magnitudes are 0)."""
    weighted = F.aggregate(
        F.zip_with(F.col(m), F.sequence(F.lit(0), F.size(m) - 1), lambda x, k: x * k),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
    s = A.total(F.col(m))
    return spectra.select(
        "*",
        (F.array_position(F.col(m), F.array_max(m)) - 1).cast("int").alias("peak_bin"),
        F.when(s > 0, weighted * F.lit(hz_per_bin) / s).alias("mean_freq_hz"),
    )


def spectral_shape(spectra: DataFrame, m: str = "magnitudes") -> DataFrame:
    """Add skewness and excess kurtosis of the magnitudes as population moments."""
    centred = spectra.withColumn("_d", A.deviations(F.col(m), A.mean(F.col(m))))

    def moment(p):
        return F.aggregate(F.col("_d"), F.lit(0.0), lambda acc, d: acc + F.pow(d, F.lit(p))) / F.size(m)

    with_m = centred.withColumn("_m2", moment(2)).withColumn("_m3", moment(3)).withColumn("_m4", moment(4))
    return with_m.select(
        "*",
        F.when(F.col("_m2") > 0, F.col("_m3") / F.pow(F.col("_m2"), F.lit(1.5))).alias("skewness"),
        F.when(F.col("_m2") > 0, F.col("_m4") / (F.col("_m2") * F.col("_m2")) - 3).alias("kurtosis"),
    ).drop("_d", "_m2", "_m3", "_m4")


def band_energy(m):
    """Mean of the squared magnitudes over each of the fourteen fixed bands."""
    return F.array(
        *[A.energy(F.slice(m, lo + 1, hi - lo + 1)) for lo, hi in BANDS]
    )


def autoregression(long: DataFrame, v: str = "v", order: int = 4, out: str = "ar_coefficients") -> DataFrame:
    """Add the Burg autoregression coefficients of ``v``."""
    return long.withColumn(out, autoregression_udf(order)(F.col(v)))
