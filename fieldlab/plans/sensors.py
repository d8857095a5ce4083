"""Sensor telemetry jobs: block averages, thermistor temperatures, sound peaks and
read-quality accounting over ``sensor_reads`` and the ``devices`` registry.

Each query takes a session and the folder holding the Parquet tables and
returns a DataFrame. ``*_SQL`` constants state the same result in plain SQL over
tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.functions.thermistor import divider_resistance, thermistor_celsius
from fieldlab.operators import blocks as bl
from fieldlab.operators.blocks import block_average, devices_of_kind, peaks_with_holdoff
from fieldlab.operators.scan import ranged_distinct, with_previous
from fieldlab.session import write_table
from fieldlab.sources.tables import read_table

BLOCK_SIZE = 10
HOLDOFF_MS = 3000
LATE_AFTER_SECONDS = 60


def _reads_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    reads = read_table(spark, data_dir, "sensor_reads")
    devices = devices_of_kind(read_table(spark, data_dir, "devices"), kind)
    return reads.join(devices, "device_id", "left_semi")


def with_temperature(blocks: DataFrame) -> DataFrame:
    """Add divider resistance (ohms and kilo-ohms) and Celsius of each block mean.

    The conversion is non-linear, so it is applied to the block mean, never to
    single reads.
    """
    ohms = divider_resistance(F.col("mean_level"))
    return blocks.select(
        "device_id",
        "block_no",
        "ts",
        "mean_level",
        ohms.alias("resistance_ohms"),
        (ohms / F.lit(1000.0)).alias("resistance_kohms"),
        thermistor_celsius(ohms).alias("celsius"),
    )


def block_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the mean of every run of ten consecutive valid reads."""
    return block_average(read_table(spark, data_dir, "sensor_reads"), BLOCK_SIZE)


BLOCK_AVERAGES_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (device_id, seq) device_id, seq, ts, level
  FROM sensor_reads WHERE level IS NOT NULL
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS pos FROM valid
), blocks AS (
  SELECT device_id, (pos - 1) // 10 + 1 AS block_no, count(*) AS n,
         min(seq) AS first_seq, max(seq) AS last_seq, arg_max(ts, seq) AS ts,
         avg(CAST(level AS DOUBLE)) AS mean_level
  FROM positioned GROUP BY 1, 2
)
SELECT device_id, block_no, first_seq, last_seq, ts, mean_level FROM blocks WHERE n = 10
"""


def thermistor_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Thermistor blocks with divider resistance and temperature in Celsius, written to
    ``out_dir`` in ranges of device and block."""
    blocks = block_average(_reads_of_kind(spark, data_dir, "thermistor"), BLOCK_SIZE)
    ordered = with_temperature(blocks).repartitionByRange("device_id", "block_no").sortWithinPartitions("device_id", "block_no")
    return write_table(ordered, out_dir, "temperatures")


_KIND_BLOCKS_CTES = """
valid AS (
  SELECT DISTINCT ON (r.device_id, r.seq) r.device_id, r.seq, r.ts, r.level
  FROM sensor_reads r
  WHERE r.level IS NOT NULL
    AND r.device_id IN (SELECT device_id FROM devices WHERE lower(trim(kind)) = '{kind}')
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS pos FROM valid
), grouped AS (
  SELECT device_id, (pos - 1) // 10 + 1 AS block_no, count(*) AS n,
         arg_max(ts, seq) AS ts, avg(CAST(level AS DOUBLE)) AS mean_level
  FROM positioned GROUP BY 1, 2
), blocks AS (
  SELECT device_id, block_no, ts, mean_level FROM grouped WHERE n = 10
)"""

_TEMPERATURE_CTES = _KIND_BLOCKS_CTES.format(kind="thermistor") + """,
ohms AS (
  SELECT *, CASE WHEN mean_level > 0 AND mean_level < 1
                 THEN 10000.0 * mean_level / (1.0 - mean_level) END AS resistance_ohms
  FROM blocks
), temps AS (
  SELECT device_id, block_no, ts, mean_level, resistance_ohms,
         resistance_ohms / 1000.0 AS resistance_kohms,
         1.0 / (ln(resistance_ohms / 10000.0) / 3435.0 + 1.0 / 298.15) - 273.15 AS celsius
  FROM ohms
)"""

THERMISTOR_TEMPERATURE_SQL = "WITH " + _TEMPERATURE_CTES + "\nSELECT * FROM temps\n"


def record_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sound sensor, each block that sets a new all-time maximum above zero."""
    blocks = block_average(_reads_of_kind(spark, data_dir, "sound"), BLOCK_SIZE)
    return bl.record_peaks(blocks, 0.0).select("device_id", "block_no", "ts", "mean_level")


RECORD_PEAKS_SQL = "WITH " + _KIND_BLOCKS_CTES.format(kind="sound") + """,
running AS (
  SELECT *, max(mean_level) OVER (PARTITION BY device_id ORDER BY block_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM blocks
)
SELECT device_id, block_no, ts, mean_level FROM running
WHERE mean_level > 0 AND (before IS NULL OR mean_level > before)
"""


def sound_peak_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sound sensor, new maximum block levels with a three-second hold-off, written to
    ``out_dir``."""
    blocks = block_average(_reads_of_kind(spark, data_dir, "sound"), BLOCK_SIZE)
    return write_table(peaks_with_holdoff(blocks, 0.0, HOLDOFF_MS), out_dir, "alerts")


SOUND_PEAK_ALERTS_SQL = "WITH RECURSIVE " + _KIND_BLOCKS_CTES.format(kind="sound") + """,
walk AS (
  SELECT device_id, block_no, ts, mean_level,
         mean_level > 0 AS alert,
         greatest(mean_level, 0.0) AS maximum,
         CASE WHEN mean_level > 0 THEN ts + INTERVAL 3000 MILLISECOND END AS hold_until
  FROM blocks WHERE block_no = 1
  UNION ALL
  SELECT b.device_id, b.block_no, b.ts, b.mean_level,
         awake AND b.mean_level > w.maximum,
         CASE WHEN awake AND b.mean_level > w.maximum THEN b.mean_level ELSE w.maximum END,
         CASE WHEN awake AND b.mean_level > w.maximum THEN b.ts + INTERVAL 3000 MILLISECOND
              ELSE w.hold_until END
  FROM walk w
  JOIN (SELECT *, block_no - 1 AS prior_no FROM blocks) b
    ON b.device_id = w.device_id AND b.prior_no = w.block_no,
  LATERAL (SELECT w.hold_until IS NULL OR b.ts >= w.hold_until AS awake)
)
SELECT device_id, block_no, ts, mean_level FROM walk WHERE alert
"""


def device_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thermistor: block count, valid temperatures, min/mean/max and time covered."""
    temps = thermistor_temperature(spark, data_dir)
    summary = temps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.count("celsius").alias("valid_count"),
        F.min("celsius").alias("min_celsius"),
        F.avg("celsius").alias("mean_celsius"),
        F.max("celsius").alias("max_celsius"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    sites = read_table(spark, data_dir, "devices").select("device_id", "site")
    return summary.join(sites, "device_id", "left").select(
        "device_id", "site", "block_count", "valid_count", "min_celsius", "mean_celsius",
        "max_celsius", "first_ts", "last_ts",
    )


DEVICE_TEMPERATURE_SUMMARY_SQL = "WITH " + _TEMPERATURE_CTES + """
SELECT t.device_id, d.site, count(*) AS block_count, count(celsius) AS valid_count,
       min(celsius) AS min_celsius, avg(celsius) AS mean_celsius, max(celsius) AS max_celsius,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM temps t LEFT JOIN devices d ON d.device_id = t.device_id
GROUP BY t.device_id, d.site
"""


def device_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: landed rows, repeated deliveries, failed, saturated and late
    reads, gaps in the read counter and the largest landing delay."""
    reads = read_table(spark, data_dir, "sensor_reads")
    landed = reads.groupBy("device_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    distinct = ranged_distinct(reads.select("device_id", "seq", "level", "ts", "received_at"),
                               ["device_id"], "seq")
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    stepped = with_previous(distinct, ["device_id"], "seq", [])
    quality = stepped.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("distinct_reads"),
        F.count_if(F.col("level").isNull()).alias("failed_reads"),
        F.count_if((F.col("level") == 0) | (F.col("level") == 1)).alias("saturated_reads"),
        F.count_if(delay_us > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late_reads"),
        F.count_if(F.col("seq") - F.col("prev_seq") > 1).alias("seq_gaps"),
        F.max(delay_us / F.lit(1e6)).alias("max_delay_seconds"),
    )
    return landed.join(quality, "device_id").select(
        "device_id", "landed_rows", "distinct_reads",
        (F.col("landed_rows") - F.col("distinct_reads")).alias("repeated_rows"),
        "failed_reads", "saturated_reads", "late_reads", "seq_gaps", "max_delay_seconds",
    )


DEVICE_READ_QUALITY_SQL = """
WITH landed AS (
  SELECT device_id, count(*) AS landed_rows FROM sensor_reads GROUP BY 1
), distinct_reads AS (
  SELECT DISTINCT ON (device_id, seq) device_id, seq, level, ts, received_at FROM sensor_reads
), stepped AS (
  SELECT *, seq - lag(seq) OVER (PARTITION BY device_id ORDER BY seq) AS step,
         epoch_us(received_at) - epoch_us(ts) AS delay_us
  FROM distinct_reads
)
SELECT s.device_id, l.landed_rows, count(*) AS distinct_reads,
       l.landed_rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE level IS NULL) AS failed_reads,
       count(*) FILTER (WHERE level = 0 OR level = 1) AS saturated_reads,
       count(*) FILTER (WHERE delay_us > 60000000) AS late_reads,
       count(*) FILTER (WHERE step > 1) AS seq_gaps,
       max(delay_us / 1e6) AS max_delay_seconds
FROM stepped s JOIN landed l ON l.device_id = s.device_id
GROUP BY s.device_id, l.landed_rows
"""
