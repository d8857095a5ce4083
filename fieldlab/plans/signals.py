"""Inertial signal jobs: per-sample smoothing, filtering, derivatives and
magnitudes over whole recordings, and per-window statistics, spectra,
autoregression and gravity angles over the windows of labelled segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.functions.filters import GRAVITY_03HZ, LOWPASS_20HZ
from fieldlab.functions.window_features import BANDS
from fieldlab.operators import signals as sg
from fieldlab.operators.intervals import AXES, segment_windows
from fieldlab.operators.scan import ranged_distinct
from fieldlab.plans.activity import WINDOWS_CTES
from fieldlab.sources.tables import read_table

ACC = ["acc_x", "acc_y", "acc_z"]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_samples")


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_windows(_samples(spark, data_dir), read_table(spark, data_dir, "activity_segments"))


def samples_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceleration and rotation magnitude of every distinct sample."""
    return sg.magnitudes(_samples(spark, data_dir))


SAMPLES_MAGNITUDE_SQL = """
SELECT experiment_id, sample_no,
       sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS acc_mag,
       sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z) AS gyro_mag
FROM (SELECT DISTINCT ON (experiment_id, sample_no) * FROM activity_samples)
"""


def samples_jerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-difference derivative of each axis per recording, times 50 Hz."""
    base = ranged_distinct(_samples(spark, data_dir).select("experiment_id", "sample_no", *AXES),
                           ["experiment_id"], "sample_no")
    return sg.backward_difference(base, AXES).select("experiment_id", "sample_no", *AXES)


SAMPLES_JERK_SQL = """
WITH s AS (SELECT DISTINCT ON (experiment_id, sample_no) * FROM activity_samples)
SELECT experiment_id, sample_no, """ + ",\n       ".join(
    f"CASE WHEN row_number() OVER w = 1 THEN CASE WHEN {a} IS NOT NULL THEN 0.0 END "
    f"ELSE ({a} - lag({a}) OVER w) * 50.0 END AS {a}"
    for a in AXES
) + """
FROM s WINDOW w AS (PARTITION BY experiment_id ORDER BY sample_no)
"""


def samples_median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred running median of width three of each axis."""
    return sg.running_median3(_samples(spark, data_dir))


SAMPLES_MEDIAN_FILTER_SQL = """
WITH s AS (SELECT DISTINCT ON (experiment_id, sample_no) * FROM activity_samples)
SELECT experiment_id, sample_no, """ + ",\n       ".join(
    f"median({a}) OVER w AS {a}" for a in AXES
) + """
FROM s WINDOW w AS (PARTITION BY experiment_id ORDER BY sample_no
                    RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""


def samples_lowpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each axis through the causal third-order 20 Hz low-pass filter."""
    specs = [(LOWPASS_20HZ, a, a) for a in AXES]
    return sg.apply_filters(_samples(spark, data_dir), specs).select("experiment_id", "sample_no", *AXES)


def samples_gravity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceleration split into gravity (0.3 Hz low-pass) and body motion."""
    specs = [(GRAVITY_03HZ, a, "gravity_" + a[-1]) for a in ACC]
    filtered = sg.apply_filters(_samples(spark, data_dir), specs, keep=ACC)
    return filtered.select(
        "experiment_id", "sample_no",
        *[F.col("gravity_" + a) for a in "xyz"],
        *[(F.col("acc_" + a) - F.col("gravity_" + a)).alias("body_" + a) for a in "xyz"],
    )


# ---- window statistics ------------------------------------------------------

_AXES_CTES = WINDOWS_CTES + """,
axes AS (
  UNPIVOT (SELECT experiment_id, window_start, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z
           FROM windows)
  ON acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z INTO NAME axis VALUE v
), cells AS (
  SELECT experiment_id, window_start, axis, list_count(v) = len(v) AS ok,
         unnest(v) AS x, unnest(range(0, len(v))) AS t
  FROM axes
)"""


def window_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude spectrum (64 bins) of each window axis."""
    return sg.spectrum(sg.axes_long(_windows(spark, data_dir))).select(
        "experiment_id", "window_start", "axis", "magnitudes"
    )


_SPECTRUM_CTES = _AXES_CTES + """,
dft AS (
  SELECT experiment_id, window_start, axis, bool_and(ok) AS ok, k,
         sqrt(pow(sum(x * cos(2 * pi() * k * t / 128)), 2)
              + pow(sum(x * sin(2 * pi() * k * t / 128)), 2)) AS m
  FROM cells CROSS JOIN range(0, 64) b(k)
  GROUP BY experiment_id, window_start, axis, k
), spectra AS (
  SELECT experiment_id, window_start, axis,
         CASE WHEN bool_and(ok) THEN list(m ORDER BY k) END AS magnitudes
  FROM dft GROUP BY 1, 2, 3
)"""

WINDOW_SPECTRUM_SQL = "WITH " + _SPECTRUM_CTES + "\nSELECT * FROM spectra\n"


def window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, max, min and energy of each window axis."""
    return sg.moments(sg.axes_long(_windows(spark, data_dir))).select(
        "experiment_id", "window_start", "axis", "mean", "std", "max", "min", "energy"
    )


WINDOW_MOMENTS_SQL = "WITH " + _AXES_CTES + """
SELECT experiment_id, window_start, axis,
       CASE WHEN bool_and(ok) THEN avg(x) END AS mean,
       CASE WHEN bool_and(ok) THEN stddev_samp(x) END AS std,
       CASE WHEN bool_and(ok) THEN max(x) END AS max,
       CASE WHEN bool_and(ok) THEN min(x) END AS min,
       CASE WHEN bool_and(ok) THEN avg(x * x) END AS energy
FROM cells GROUP BY 1, 2, 3
"""


def window_mad_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median absolute deviation and interquartile range of each window axis."""
    return sg.mad_iqr(sg.axes_long(_windows(spark, data_dir))).select(
        "experiment_id", "window_start", "axis", "mad", "iqr"
    )


WINDOW_MAD_IQR_SQL = "WITH " + _AXES_CTES + """,
centre AS (
  SELECT experiment_id, window_start, axis, bool_and(ok) AS ok, quantile_cont(x, 0.5) AS med,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM cells GROUP BY 1, 2, 3
)
SELECT c.experiment_id, c.window_start, c.axis,
       CASE WHEN m.ok THEN quantile_cont(abs(c.x - m.med), 0.5) END AS mad,
       CASE WHEN m.ok THEN any_value(m.iqr) END AS iqr
FROM cells c JOIN centre m USING (experiment_id, window_start, axis)
GROUP BY c.experiment_id, c.window_start, c.axis, m.ok
"""


def window_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal magnitude area of acceleration and rotation per window."""
    return sg.signal_magnitude_area(_windows(spark, data_dir))


WINDOW_SMA_SQL = "WITH " + WINDOWS_CTES + """,
cells AS (
  SELECT experiment_id, window_start,
         list_count(acc_x) = len(acc_x) AND list_count(acc_y) = len(acc_y)
           AND list_count(acc_z) = len(acc_z) AS acc_ok,
         list_count(gyro_x) = len(gyro_x) AND list_count(gyro_y) = len(gyro_y)
           AND list_count(gyro_z) = len(gyro_z) AS gyro_ok,
         unnest(acc_x) AS ax, unnest(acc_y) AS ay, unnest(acc_z) AS az,
         unnest(gyro_x) AS gx, unnest(gyro_y) AS gy, unnest(gyro_z) AS gz
  FROM windows
)
SELECT experiment_id, window_start,
       CASE WHEN bool_and(acc_ok) THEN avg(abs(ax) + abs(ay) + abs(az)) END AS acc_sma,
       CASE WHEN bool_and(gyro_ok) THEN avg(abs(gx) + abs(gy) + abs(gz)) END AS gyro_sma
FROM cells GROUP BY 1, 2
"""


def window_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy of the normalised absolute values of each window axis."""
    return sg.entropy(sg.axes_long(_windows(spark, data_dir))).select(
        "experiment_id", "window_start", "axis", "entropy"
    )


WINDOW_ENTROPY_SQL = "WITH " + _AXES_CTES + """,
sums AS (
  SELECT experiment_id, window_start, axis, bool_and(ok) AS ok, sum(abs(x)) AS s
  FROM cells GROUP BY 1, 2, 3
)
SELECT c.experiment_id, c.window_start, c.axis,
       CASE WHEN m.ok AND m.s > 0
            THEN -sum(CASE WHEN abs(c.x) > 0 THEN abs(c.x) / m.s * ln(abs(c.x) / m.s) ELSE 0 END)
       END AS entropy
FROM cells c JOIN sums m USING (experiment_id, window_start, axis)
GROUP BY c.experiment_id, c.window_start, c.axis, m.ok, m.s
"""


def window_axis_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each axis pair of acceleration and rotation per window."""
    return sg.axis_correlation(_windows(spark, data_dir))


WINDOW_AXIS_CORRELATION_SQL = "WITH " + WINDOWS_CTES + """,
sensors AS (
  SELECT experiment_id, window_start, 'acc' AS sensor, acc_x AS x, acc_y AS y, acc_z AS z FROM windows
  UNION ALL
  SELECT experiment_id, window_start, 'gyro', gyro_x, gyro_y, gyro_z FROM windows
), cells AS (
  SELECT experiment_id, window_start, sensor,
         list_count(x) = len(x) AS xo, list_count(y) = len(y) AS yo, list_count(z) = len(z) AS zo,
         unnest(x) AS x, unnest(y) AS y, unnest(z) AS z
  FROM sensors
)
SELECT experiment_id, window_start, sensor,
       CASE WHEN bool_and(xo) AND bool_and(yo) AND max(x) > min(x) AND max(y) > min(y)
            THEN greatest(-1.0, least(1.0, corr(x, y))) END AS corr_xy,
       CASE WHEN bool_and(xo) AND bool_and(zo) AND max(x) > min(x) AND max(z) > min(z)
            THEN greatest(-1.0, least(1.0, corr(x, z))) END AS corr_xz,
       CASE WHEN bool_and(yo) AND bool_and(zo) AND max(y) > min(y) AND max(z) > min(z)
            THEN greatest(-1.0, least(1.0, corr(y, z))) END AS corr_yz
FROM cells GROUP BY 1, 2, 3
"""


def _spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    spectra = window_spectrum(spark, data_dir)
    return spectra.where(F.col("magnitudes").isNotNull())


def spectral_peak_mean_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest bin and magnitude-weighted mean frequency of each window axis."""
    return sg.peak_and_mean_frequency(_spectra(spark, data_dir)).select(
        "experiment_id", "window_start", "axis", "peak_bin", "mean_freq_hz"
    )


SPECTRAL_PEAK_MEAN_FREQ_SQL = "WITH " + _SPECTRUM_CTES + """,
bins AS (
  SELECT experiment_id, window_start, axis, unnest(magnitudes) AS m,
         unnest(range(0, 64)) AS k, magnitudes
  FROM spectra WHERE magnitudes IS NOT NULL
)
SELECT experiment_id, window_start, axis,
       CAST(list_position(any_value(magnitudes), list_max(any_value(magnitudes))) - 1 AS INTEGER)
         AS peak_bin,
       CASE WHEN sum(m) > 0 THEN sum(k * 50.0 / 128 * m) / sum(m) END AS mean_freq_hz
FROM bins GROUP BY 1, 2, 3
"""


def spectral_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of the 64 magnitudes of each window axis."""
    return sg.spectral_shape(_spectra(spark, data_dir)).select(
        "experiment_id", "window_start", "axis", "skewness", "kurtosis"
    )


SPECTRAL_SHAPE_SQL = "WITH " + _SPECTRUM_CTES + """,
bins AS (
  SELECT experiment_id, window_start, axis, unnest(magnitudes) AS m, list_avg(magnitudes) AS mu
  FROM spectra WHERE magnitudes IS NOT NULL
), moments AS (
  SELECT experiment_id, window_start, axis, avg(pow(m - mu, 2)) AS m2,
         avg(pow(m - mu, 3)) AS m3, avg(pow(m - mu, 4)) AS m4
  FROM bins GROUP BY 1, 2, 3
)
SELECT experiment_id, window_start, axis,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM moments
"""


def window_band_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy of each window axis's spectrum in fourteen fixed bands."""
    return _spectra(spark, data_dir).select(
        "experiment_id", "window_start", "axis", sg.band_energy(F.col("magnitudes")).alias("band_energy")
    )


WINDOW_BAND_ENERGY_SQL = "WITH " + _SPECTRUM_CTES + """
SELECT experiment_id, window_start, axis, [""" + ", ".join(
    f"list_avg(list_transform(magnitudes[{lo + 1}:{hi + 1}], lambda x: x * x))" for lo, hi in BANDS
) + """] AS band_energy
FROM spectra WHERE magnitudes IS NOT NULL
"""


def window_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four Burg autoregression coefficients of each window axis."""
    return sg.autoregression(sg.axes_long(_windows(spark, data_dir))).select(
        "experiment_id", "window_start", "axis", "ar_coefficients"
    )


def window_gravity_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven angles per window between mean gravity and the mean body
    acceleration, body jerk, rotation and rotation jerk vectors, and the axes."""
    from fieldlab.plans.features import gravity_angles, motion_windows

    return gravity_angles(motion_windows(spark, data_dir))
