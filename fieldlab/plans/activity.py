"""Activity-recognition data jobs: labelled samples, windows, segment summaries,
subject splits, the feature catalogue and the labelled points written as dense
or sparse text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlab.functions.text import stripped
from fieldlab.operators.intervals import (
    AXES,
    WINDOW_SIZE,
    distinct_segments,
    label_samples as label_by_segment,
    segment_windows,
)
from fieldlab.session import scratch_dir, write_table
from fieldlab.sources.points import (
    read_dense_points,
    read_libsvm_points,
    write_dense_points,
    write_libsvm_points,
)
from fieldlab.sources.tables import read_table

# Subjects held out for testing; every other subject is used for training.
TEST_SUBJECTS = [2, 4, 9, 10, 12, 13, 18, 20, 24]
SAMPLE_RATE_HZ = 50
FEATURE_COUNT = 561


def _samples_and_segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "activity_samples"), read_table(spark, data_dir, "activity_segments")


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample inside a labelled segment with its subject and activity."""
    samples, segments = _samples_and_segments(spark, data_dir)
    return label_by_segment(samples, segments).select(
        "experiment_id", "sample_no", "subject_id", "activity_id", *AXES
    )


LABEL_SAMPLES_SQL = """
WITH samples AS (SELECT DISTINCT ON (experiment_id, sample_no) * FROM activity_samples),
segs AS (SELECT DISTINCT ON (experiment_id, start_sample) * FROM activity_segments)
SELECT s.experiment_id, s.sample_no, g.subject_id, g.activity_id,
       s.acc_x, s.acc_y, s.acc_z, s.gyro_x, s.gyro_y, s.gyro_z
FROM samples s JOIN segs g
  ON g.experiment_id = s.experiment_id AND s.sample_no BETWEEN g.start_sample AND g.end_sample
"""


def activity_windowing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full, half-overlapping 128-sample windows of every segment, six arrays each, written
    to ``out_dir``."""
    samples, segments = _samples_and_segments(spark, data_dir)
    return write_table(segment_windows(samples, segments), out_dir, "windows")


WINDOWS_CTES = """
samples AS (SELECT DISTINCT ON (experiment_id, sample_no) * FROM activity_samples),
segs AS (
  SELECT DISTINCT ON (experiment_id, start_sample) *,
         CASE WHEN end_sample - start_sample + 1 >= 128
              THEN (end_sample - start_sample + 1 - 128) // 64 + 1 ELSE 0 END AS n
  FROM activity_segments
), wins AS (
  SELECT experiment_id, subject_id, activity_id, start_sample,
         unnest(range(0, n)) AS window_no
  FROM segs
), window_cells AS (
  SELECT w.*, w.start_sample + 64 * w.window_no AS window_start, p.i
  FROM wins w CROSS JOIN range(0, 128) p(i)
), windows AS (
  SELECT c.experiment_id, c.window_start, c.window_start + 127 AS window_end,
         CAST(c.window_no AS INTEGER) AS window_no, c.subject_id, c.activity_id,
         list(s.acc_x ORDER BY c.i) AS acc_x, list(s.acc_y ORDER BY c.i) AS acc_y,
         list(s.acc_z ORDER BY c.i) AS acc_z, list(s.gyro_x ORDER BY c.i) AS gyro_x,
         list(s.gyro_y ORDER BY c.i) AS gyro_y, list(s.gyro_z ORDER BY c.i) AS gyro_z
  FROM window_cells c LEFT JOIN samples s
    ON s.experiment_id = c.experiment_id AND s.sample_no = c.window_start + c.i
  GROUP BY 1, 2, 3, 4, 5, 6
)"""

ACTIVITY_WINDOWING_SQL = "WITH " + WINDOWS_CTES + "\nSELECT * FROM windows\n"


def segments_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct segment with its trimmed activity name and length in samples."""
    segments = distinct_segments(read_table(spark, data_dir, "activity_segments"))
    names = read_table(spark, data_dir, "activity_names").select(
        "activity_id", stripped("name").alias("activity_name")
    )
    return segments.join(names, "activity_id", "left").select(
        "experiment_id", "start_sample", "end_sample", "subject_id", "activity_id", "activity_name",
        (F.col("end_sample") - F.col("start_sample") + 1).alias("sample_count"),
    )


SEGMENTS_WITH_NAMES_SQL = """
SELECT s.experiment_id, s.start_sample, s.end_sample, s.subject_id, s.activity_id,
       trim(n.name) AS activity_name, s.end_sample - s.start_sample + 1 AS sample_count
FROM (SELECT DISTINCT ON (experiment_id, start_sample) * FROM activity_segments) s
LEFT JOIN activity_names n USING (activity_id)
"""


def segment_duration_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed activity: segments, labelled samples, seconds, subjects, short segments."""
    segs = segments_with_names(spark, data_dir)
    per_activity = segs.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("sample_count").alias("labelled_samples"),
        F.countDistinct("subject_id").alias("subjects"),
        F.count_if(F.col("sample_count") < WINDOW_SIZE).alias("short_segments"),
    )
    names = read_table(spark, data_dir, "activity_names").select(
        "activity_id", stripped("name").alias("activity_name")
    )
    zero = F.lit(0).cast("long")
    samples = F.coalesce(F.col("labelled_samples"), zero)
    return names.join(per_activity, "activity_id", "left").select(
        "activity_id", "activity_name",
        F.coalesce("segments", zero).alias("segments"),
        samples.alias("labelled_samples"),
        (samples / F.lit(float(SAMPLE_RATE_HZ))).alias("seconds"),
        F.coalesce("subjects", zero).alias("subjects"),
        F.coalesce("short_segments", zero).alias("short_segments"),
    )


SEGMENT_DURATION_BY_ACTIVITY_SQL = """
WITH segs AS (
  SELECT DISTINCT ON (experiment_id, start_sample) *,
         end_sample - start_sample + 1 AS sample_count
  FROM activity_segments
), agg AS (
  SELECT activity_id, count(*) AS segments, sum(sample_count) AS labelled_samples,
         count(DISTINCT subject_id) AS subjects,
         count(*) FILTER (WHERE sample_count < 128) AS short_segments
  FROM segs GROUP BY 1
)
SELECT n.activity_id, trim(n.name) AS activity_name, coalesce(a.segments, 0) AS segments,
       CAST(coalesce(a.labelled_samples, 0) AS BIGINT) AS labelled_samples,
       coalesce(a.labelled_samples, 0) / 50.0 AS seconds,
       coalesce(a.subjects, 0) AS subjects, coalesce(a.short_segments, 0) AS short_segments
FROM activity_names n LEFT JOIN agg a USING (activity_id)
"""


def subject_split(df: DataFrame, subject: str = "subject_id") -> DataFrame:
    """Add ``split``: 'test' for held-out subjects, else 'train'."""
    return df.withColumn(
        "split", F.when(F.col(subject).isin(*TEST_SUBJECTS), "test").otherwise("train")
    )


def window_subject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled window assigned to training or test by its subject."""
    return subject_split(read_table(spark, data_dir, "window_labels")).select(
        "window_id", "subject_id", "split"
    )


_SPLIT_CASE = "CASE WHEN subject_id IN (2, 4, 9, 10, 12, 13, 18, 20, 24) THEN 'test' ELSE 'train' END"

WINDOW_SUBJECT_SPLIT_SQL = f"SELECT window_id, subject_id, {_SPLIT_CASE} AS split FROM window_labels"


def window_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows per split and activity class, with the share of the split."""
    labels = subject_split(read_table(spark, data_dir, "window_labels"))
    counts = labels.groupBy("split", "activity_id").agg(F.count(F.lit(1)).alias("_w"))
    totals = labels.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    grid = read_table(spark, data_dir, "activity_names").select(
        F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"),
        "activity_id",
        stripped("name").alias("activity_name"),
    )
    windows = F.coalesce(F.col("_w"), F.lit(0).cast("long"))
    return (
        grid.join(counts, ["split", "activity_id"], "left")
        .join(totals, "split", "left")
        .select(
            "split", "activity_id", "activity_name", windows.alias("windows"),
            F.when(F.col("_total") > 0, windows / F.col("_total")).alias("share"),
        )
    )


WINDOW_CLASS_BALANCE_SQL = f"""
WITH labels AS (SELECT *, {_SPLIT_CASE} AS split FROM window_labels),
counts AS (SELECT split, activity_id, count(*) AS w FROM labels GROUP BY 1, 2),
totals AS (SELECT split, count(*) AS total FROM labels GROUP BY 1),
grid AS (
  SELECT s.split, n.activity_id, trim(n.name) AS activity_name
  FROM activity_names n CROSS JOIN (VALUES ('train'), ('test')) s(split)
)
SELECT g.split, g.activity_id, g.activity_name, coalesce(c.w, 0) AS windows,
       CASE WHEN t.total > 0 THEN coalesce(c.w, 0) / t.total END AS share
FROM grid g
LEFT JOIN counts c ON c.split = g.split AND c.activity_id = g.activity_id
LEFT JOIN totals t ON t.split = g.split
"""


def feature_catalog_table(names: DataFrame) -> DataFrame:
    """Split feature names at their first two '-' into signal, statistic and
    ordinal, and give the k-th repeat of a name the form name#k."""
    same = Window.partitionBy("name")
    parts = F.split(F.col("name"), "-", 3)
    occurrences = F.count(F.lit(1)).over(same)
    repeat_no = F.row_number().over(same.orderBy("feature_no"))
    return names.select("feature_no", stripped(F.col("name")).alias("name")).select(
        "feature_no",
        "name",
        F.element_at(parts, 1).alias("signal"),
        F.when(F.size(parts) >= 2, F.element_at(parts, 2)).alias("statistic"),
        F.when(F.size(parts) >= 3, F.element_at(parts, 3)).alias("ordinal"),
        occurrences.cast("int").alias("occurrences"),
        F.when(occurrences == 1, F.col("name"))
        .otherwise(F.concat(F.col("name"), F.lit("#"), repeat_no.cast("string")))
        .alias("unique_name"),
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 561 feature names parsed into parts, with unique forms for repeats."""
    return feature_catalog_table(read_table(spark, data_dir, "feature_names"))


FEATURE_CATALOG_SQL = """
WITH t AS (SELECT feature_no, trim(name) AS name FROM feature_names),
p AS (
  SELECT *, string_split(name, '-') AS parts,
         count(*) OVER (PARTITION BY name) AS occurrences,
         row_number() OVER (PARTITION BY name ORDER BY feature_no) AS k
  FROM t
)
SELECT feature_no, name, parts[1] AS signal,
       CASE WHEN len(parts) >= 2 THEN parts[2] END AS statistic,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], '-') END AS ordinal,
       CAST(occurrences AS INTEGER) AS occurrences,
       CASE WHEN occurrences = 1 THEN name ELSE name || '#' || k END AS unique_name
FROM p
"""


def training_points(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Pair each window label with its feature row by window_id, the labels
    driving; fails when a label has no feature row. Adds the subject split, the
    label as double and the features widened to double."""
    missing = labels.join(features, "window_id", "left_anti").limit(1).count()
    if missing:
        raise ValueError("a window label has no feature row")
    paired = labels.join(features, "window_id")
    return subject_split(paired).select(
        "window_id",
        "split",
        F.col("activity_id").cast("double").alias("label"),
        F.transform("features", lambda x: x.cast("double")).alias("features"),
        F.col("features").alias("_float_features"),
        "activity_id",
        "subject_id",
    )


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled windows of the tables with their split, label and features."""
    return training_points(
        read_table(spark, data_dir, "window_labels"), read_table(spark, data_dir, "window_features")
    )


def window_training_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled windows as (window_id, split, label, features), also written as text lines
    to a folder of ``out_dir`` per split. Fails, and writes nothing, when a label has no
    feature row."""
    points = labelled_points(spark, data_dir)
    write_training_points(points, out_dir or scratch_dir(spark, "training-points"))
    return points.select("window_id", "split", "label", "features")


def write_training_points(points: DataFrame, out_dir: str) -> None:
    """Write each split's points as text lines (features, then label) to its own
    folder ``split=<name>``; only the splits present are overwritten."""
    write_dense_points(points, out_dir, features="_float_features", label="label", partition_by="split")


WINDOW_TRAINING_POINTS_SQL = f"""
SELECT l.window_id, {_SPLIT_CASE.replace('subject_id', 'l.subject_id')} AS split,
       CAST(l.activity_id AS DOUBLE) AS label, CAST(f.features AS DOUBLE[]) AS features
FROM window_labels l JOIN window_features f USING (window_id)
"""


def window_points_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points as dense text, then read the training split back with the
    label taken from the last value of each line."""
    folder = scratch_dir(spark, "dense-points")
    write_training_points(labelled_points(spark, data_dir), folder)
    return read_dense_points(spark, f"{folder}/split=train", label_at="last")


WINDOW_POINTS_TEXT_ROUNDTRIP_SQL = f"""
SELECT CAST(l.activity_id AS DOUBLE) AS label,
       list_transform(f.features, lambda x: CAST(CAST(x AS VARCHAR) AS DOUBLE)) AS features
FROM window_labels l JOIN window_features f USING (window_id)
WHERE {_SPLIT_CASE.replace('subject_id', 'l.subject_id')} = 'train'
"""


def window_points_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points as LIBSVM lines (label activity_id - 1) and read them back
    with 561 features as dense vectors."""
    folder = scratch_dir(spark, "libsvm-points")
    points = labelled_points(spark, data_dir).select(
        (F.col("activity_id") - 1).cast("double").alias("label"), F.col("_float_features").alias("features")
    )
    write_libsvm_points(points, folder)
    return read_libsvm_points(spark, folder, FEATURE_COUNT)


WINDOW_POINTS_LIBSVM_SQL = """
SELECT CAST(l.activity_id - 1 AS DOUBLE) AS label,
       list_transform(f.features, lambda x: CAST(CAST(x AS VARCHAR) AS DOUBLE)) AS features
FROM window_labels l JOIN window_features f USING (window_id)
"""
