"""From raw inertial samples to the 561-value feature vector of every window.

1. Per recording, in sample order: denoise all six axes with the 20 Hz
   low-pass filter, take gravity as the 0.3 Hz low-pass of the denoised
   acceleration, body acceleration as the remainder, and the jerk of body
   acceleration and rotation by backward difference.
2. Cut the labelled segments into 128-sample windows of these 15 signals.
3. Per window, compute time-domain statistics of the 3-axis signals and their
   magnitudes, frequency-domain statistics of their spectra, and the angles
   between mean gravity and the mean motion vectors, and concatenate them in
   the order of the feature catalogue.

Every step is a Spark job over all recordings; undefined values (a NULL
element, a flat signal) become 0 in the final vector so estimators accept it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlab.functions import arrays as A
from fieldlab.functions import window_features as wf
from fieldlab.functions.filters import GRAVITY_03HZ, LOWPASS_20HZ, cascade
from fieldlab.functions.text import stripped
from fieldlab.functions.window_features import MOTION_COLUMNS, XYZ
from fieldlab.operators import signals as sg
from fieldlab.operators import trees
from fieldlab.operators.evaluate import error_rate
from fieldlab.operators.intervals import AXES, WINDOW_HOP, label_samples, recording_windows, segment_windows
from fieldlab.plans.activity import SAMPLE_RATE_HZ, subject_split
from fieldlab.session import materialize, scratch_dir
from fieldlab.sources.tables import read_table

#: Windows whose features are computed at once: their statistics take far more memory than they do.
WINDOWS_TOGETHER = 256


def motion_samples(samples: DataFrame) -> DataFrame:
    """Per sample: body acceleration, gravity, body jerk, rotation and rotation
    jerk, three axes each."""
    denoise_then_gravity = cascade(LOWPASS_20HZ, GRAVITY_03HZ)
    specs = [(LOWPASS_20HZ, a, "_f_" + a) for a in AXES]
    specs += [(denoise_then_gravity, f"acc_{a}", f"gravity_{a}") for a in XYZ]
    filtered = sg.apply_filters(samples, specs)
    motion = filtered.select(
        "experiment_id", "sample_no",
        *[(F.col(f"_f_acc_{a}") - F.col(f"gravity_{a}")).alias(f"body_{a}") for a in XYZ],
        *[F.col(f"gravity_{a}") for a in XYZ],
        *[F.col(f"_f_gyro_{a}").alias(f"gyro_{a}") for a in XYZ],
    )
    for a in XYZ:
        motion = motion.withColumn(f"body_jerk_{a}", F.col(f"body_{a}")).withColumn(
            f"gyro_jerk_{a}", F.col(f"gyro_{a}")
        )
    jerks = [f"body_jerk_{a}" for a in XYZ] + [f"gyro_jerk_{a}" for a in XYZ]
    return sg.backward_difference(motion, jerks).select("experiment_id", "sample_no", *MOTION_COLUMNS)


def motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of labelled segments holding the 15 motion signals."""
    samples = read_table(spark, data_dir, "activity_samples")
    segments = read_table(spark, data_dir, "activity_segments")
    return segment_windows(motion_samples(samples), segments, columns=MOTION_COLUMNS)


def _angle(u: list[Column], v: list[Column]) -> Column:
    dot = sum((a * b for a, b in zip(u, v)), F.lit(0.0))
    nu = F.sqrt(sum((a * a for a in u), F.lit(0.0)))
    nv = F.sqrt(sum((b * b for b in v), F.lit(0.0)))
    cos = dot / (nu * nv)
    return F.when((nu > 0) & (nv > 0), F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos))))


def _angle_columns() -> list[Column]:
    def means(prefix):
        return [A.mean(F.col(f"{prefix}_{a}")) for a in XYZ]

    g = means("gravity")
    one, zero = F.lit(1.0), F.lit(0.0)
    return [
        _angle(means("body"), g),
        _angle(means("body_jerk"), g),
        _angle(means("gyro"), g),
        _angle(means("gyro_jerk"), g),
        _angle([one, zero, zero], g),
        _angle([zero, one, zero], g),
        _angle([zero, zero, one], g),
    ]


def gravity_angles(windows: DataFrame) -> DataFrame:
    """Per window, the seven angles (radians) between mean gravity and the mean
    body acceleration, body jerk, rotation and rotation jerk, and the axes."""
    names = ["angle_body_acc", "angle_body_jerk", "angle_gyro", "angle_gyro_jerk",
             "angle_x", "angle_y", "angle_z"]
    return windows.select(
        "experiment_id", "window_start",
        *[c.alias(n) for c, n in zip(_angle_columns(), names)],
    )


def _batch_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, WINDOWS_TOGETHER):
            some = batch.slice(low, WINDOWS_TOGETHER)
            signals = {c: some[c].flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1) for c in MOTION_COLUMNS}
            values = wf.feature_matrix(signals)
            out = {c: some[c] for c in some.schema.names if c not in MOTION_COLUMNS}
            starts = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_pydict(out | {"features": pa.ListArray.from_arrays(starts, values.ravel())})


def feature_vectors(windows: DataFrame) -> DataFrame:
    """Per window, its other columns and the 561 features as one array<double>
    (undefined values 0), computed batch by batch on the executors."""
    kept = [f for f in windows.schema if f.name not in (*MOTION_COLUMNS, "window_no")]
    schema = T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return windows.select(*(f.name for f in kept), *MOTION_COLUMNS).mapInArrow(_batch_features, schema)


def feature_names() -> list[str]:
    """The 561 feature names in vector order."""
    return wf.feature_names()


def activity_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 561-value feature vector of every window of raw labelled samples."""
    return feature_vectors(motion_windows(spark, data_dir))


def train_raw_sample_tree(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit the 12-class tree on features extracted from raw samples of training subjects,
    write it to a new folder, and return a report of its error on held-out subjects."""
    points = subject_split(activity_feature_extraction(spark, data_dir)).select(
        "split", "activity_id", (F.col("activity_id") - 1).cast("double").alias("class_index"), "features"
    )
    points = trees.as_vectors(points).cache()
    model = trees.fit_tree(points.where(F.col("split") == "train"), label="class_index")
    model.write().save(f"{out_dir}/model")
    predicted = model.transform(points.where(F.col("split") == "test")).withColumn("predicted_id", trees.predicted_class())
    counts = {r.split: r["count"] for r in points.groupBy("split").count().collect()}
    err = error_rate(predicted, "activity_id", "predicted_id").collect()[0]
    points.unpersist()
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), err.error, model.depth, model.numNodes)],
        "train_rows bigint, test_rows bigint, test_error double, depth int, node_count int",
    )


def activity_tree_on_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 12-class tree on features extracted from raw samples (training
    subjects), save it, and report its error on held-out subjects."""
    return train_raw_sample_tree(spark, data_dir, scratch_dir(spark, "raw-sample-tree"))


def recognise_windows(samples: DataFrame, segments: DataFrame, names: DataFrame, model_dir: str) -> DataFrame:
    """The activity of every complete window of whole recordings, by the tree that
    :func:`train_raw_sample_tree` saved in ``model_dir``, beside the activity of the
    labelled segment that contains the whole window, if one does."""
    windows = recording_windows(motion_samples(samples), MOTION_COLUMNS)
    model = DecisionTreeClassificationModel.load(f"{model_dir}/model")
    points = trees.as_vectors(feature_vectors(windows))
    recognised = model.transform(points).select("experiment_id", "window_start", "window_end", trees.predicted_class().alias("predicted_id"))
    recognised = materialize(recognised, "recognised")
    starts = recognised.withColumn("sample_no", F.col("window_start"))
    labelled = label_samples(starts, segments, distinct=False).where("window_end <= end_sample").select("experiment_id", "window_start", "activity_id")
    named = names.select(F.col("activity_id").alias("predicted_id"), stripped("name").alias("predicted_name"))
    return recognised.join(labelled, ["experiment_id", "window_start"], "left").join(named, "predicted_id", "left").select(
        "experiment_id", "window_start", "window_end", "predicted_id", "predicted_name", "activity_id"
    )


def recording_activity_recognition(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The activity throughout whole recordings, also where nobody labelled it, by the
    tree saved in ``model_dir``; without one, it is trained and saved first. The windows
    are written before they are returned."""
    if model_dir is None:
        model_dir = scratch_dir(spark, "raw-sample-tree")
        train_raw_sample_tree(spark, data_dir, model_dir)
    samples, segments, names = (read_table(spark, data_dir, f"activity_{t}") for t in ("samples", "segments", "names"))
    return materialize(recognise_windows(samples, segments, names, model_dir), "recognised-windows")


def activity_segments_of(windows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join recognised windows to a timeline of segments, and count how many of a
    segment's samples are labelled by hand, and alike.

    A window speaks for its first half, or for all of it when no window follows half a
    window later. ``labelled`` has (experiment_id, sample_no, activity_id).
    """
    key = ["experiment_id", "window_start"]
    follows = windows.select("experiment_id", (F.col("window_start") - WINDOW_HOP).alias("window_start"), F.lit(True).alias("_follows"))
    spans = windows.join(follows, key, "left").select(
        "experiment_id", F.col("window_start").alias("start_sample"), "predicted_id", "predicted_name",
        F.when(F.col("_follows"), F.col("window_start") + WINDOW_HOP - 1).otherwise(F.col("window_end")).alias("end_sample"),
    )
    # Windows are few: one for 64 samples of a recording.
    in_order = Window.partitionBy("experiment_id").orderBy("start_sample")
    before = F.lag(F.struct("end_sample", "predicted_id")).over(in_order)
    goes_on = (before["end_sample"] + 1 == F.col("start_sample")) & (before["predicted_id"] == F.col("predicted_id"))
    marked = spans.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    marked = materialize(marked.withColumn("_segment", F.sum("_new").over(in_order)), "spans")
    segments = marked.groupBy("experiment_id", "_segment").agg(
        F.min("start_sample").alias("start_sample"), F.max("end_sample").alias("end_sample"),
        F.min("predicted_id").alias("activity_id"), F.min("predicted_name").alias("activity_name"),
    )
    # A sample lies in the span of the window that starts last before it, or of the one before.
    start = F.col("sample_no") - F.pmod(F.col("sample_no") - F.col("_first"), F.lit(WINDOW_HOP))
    first = windows.groupBy("experiment_id").agg(F.min("window_start").alias("_first"))
    near = labelled.join(first, "experiment_id").select("experiment_id", "sample_no", F.col("activity_id").alias("_label"), F.explode(F.array(start, start - WINDOW_HOP)).alias("start_sample"))
    inside = near.join(marked, ["experiment_id", "start_sample"]).where("sample_no <= end_sample").groupBy("experiment_id", "_segment").agg(
        F.count(F.lit(1)).alias("labelled_samples"), F.count_if(F.col("_label") == F.col("predicted_id")).alias("agreeing_samples")
    )
    zero = F.lit(0).cast("long")
    return segments.join(inside, ["experiment_id", "_segment"], "left").select(
        "experiment_id", "start_sample", "end_sample", "activity_id", "activity_name",
        ((F.col("end_sample") - F.col("start_sample") + 1) / SAMPLE_RATE_HZ).alias("seconds"),
        F.coalesce("labelled_samples", zero).alias("labelled_samples"), F.coalesce("agreeing_samples", zero).alias("agreeing_samples"),
    )


def activity_timeline(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whole recordings as a timeline of recognised activities, with the samples on which
    hand-made labels agree. The timeline is written before it is returned."""
    windows = recording_activity_recognition(spark, data_dir, model_dir)
    samples, segments = (read_table(spark, data_dir, f"activity_{t}") for t in ("samples", "segments"))
    labelled = label_samples(samples.select("experiment_id", "sample_no"), segments)
    return materialize(activity_segments_of(windows, labelled), "timeline")
