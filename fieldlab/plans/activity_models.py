"""Models of the activity label on the 561 released window features: a 12-class
decision tree, and a no-intercept linear model fitted exactly or by gradient
descent, each trained on training subjects and scored on held-out subjects."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.functions.text import stripped
from fieldlab.operators import linear, trees
from fieldlab.operators.evaluate import error_rate, regression_metrics
from fieldlab.plans.activity import FEATURE_COUNT, labelled_points
from fieldlab.session import materialize, scratch_dir, write_table
from fieldlab.sources.tables import read_table

TREE_DEPTH = 5
TREE_BINS = 32
#: Trees that are fitted at the same time when each subject needs its own.
FITS_AT_ONCE = 4
GD_STEP = 1e-8
GD_ITERATIONS = 100


def _tree_points(points: DataFrame) -> DataFrame:
    """Points with the class as 0..11 (activity_id - 1) and vector features."""
    return trees.as_vectors(
        points.select("window_id", "split", "activity_id", "features",
                      (F.col("activity_id") - 1).cast("double").alias("class_index"))
    )


def fit_activity_tree(points: DataFrame):
    """Fit the Gini tree (depth 5, 32 bins) on the training split."""
    data = _tree_points(points)
    model = trees.fit_tree(data.where(F.col("split") == "train"), label="class_index",
                           max_depth=TREE_DEPTH, max_bins=TREE_BINS)
    return model, data


def tree_predictions(model, data: DataFrame) -> DataFrame:
    test = data.where(F.col("split") == "test")
    predicted = (F.col("prediction") + 1).cast("int")
    return model.transform(test).select(
        "window_id", "activity_id", predicted.alias("predicted_id"),
        (predicted == F.col("activity_id")).alias("correct"),
    )


def activity_tree_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test the 12-class tree; report split sizes, test error and size.

    The fitted tree, the test predictions and the rules are written to the folders
    ``model``, ``predictions`` and ``rules`` of ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, "activity-tree")
    points = labelled_points(spark, data_dir).cache()
    model, data = fit_activity_tree(points)
    model.write().save(f"{out_dir}/model")
    predictions = write_table(tree_predictions(model, data), f"{out_dir}/predictions", "predictions")
    write_table(_rules(spark, data_dir, model), f"{out_dir}/rules", "rules")
    counts = {r.split: r["count"] for r in points.groupBy("split").count().collect()}
    err = error_rate(predictions, "activity_id", "predicted_id").collect()[0]
    points.unpersist()
    schema = "train_rows bigint, test_rows bigint, test_error double, depth int, node_count int"
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), err.error, model.depth, model.numNodes)], schema
    )


def predict_each_subject(points: DataFrame) -> DataFrame:
    """Predict the windows of each subject by a tree fitted on those of all others.

    ``points`` has window_id, subject_id, activity_id and features. A subject gets no
    prediction if there is no other. There are a few dozen subjects at most, so that one fit
    for each is affordable; several run at a time."""
    data = materialize(trees.as_vectors(points.withColumn("class_index", (F.col("activity_id") - 1).cast("double"))), "subjects")
    subjects = [r.subject_id for r in data.select("subject_id").distinct().collect()]

    def predicted(subject: int) -> DataFrame:
        own = F.col("subject_id") == subject
        model = trees.fit_tree(data.where(~own), label="class_index", max_depth=TREE_DEPTH, max_bins=TREE_BINS)
        return model.transform(data.where(own)).withColumn("predicted_id", trees.predicted_class())

    if len(subjects) > 1:
        with ThreadPool(FITS_AT_ONCE) as pool:
            data = reduce(DataFrame.union, pool.map(inheritable_thread_target(data.sparkSession)(predicted), subjects))
    else:
        data = data.withColumn("predicted_id", F.lit(None).cast("int"))
    return data.select("window_id", "subject_id", "activity_id", "predicted_id")


def activity_error_by_person(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the tree does on a new person: per subject, the share of windows that a tree
    trained on everybody else gets wrong. Every window's prediction is written to ``out_dir``."""
    points = labelled_points(spark, data_dir).select("window_id", "subject_id", "activity_id", "features")
    predictions = write_table(predict_each_subject(points), out_dir, "predictions-by-subject")
    wrong = F.sum((F.col("predicted_id") != F.col("activity_id")).cast("long"))
    counts = predictions.groupBy("subject_id").agg(F.count("*").alias("test_rows"), wrong.alias("wrong_rows"))
    total = predictions.count()
    return counts.select(
        "subject_id", (F.lit(total) - F.col("test_rows")).cast("long").alias("train_rows"), "test_rows", "wrong_rows",
        (F.col("wrong_rows") / F.col("test_rows")).alias("test_error"),
    )


def activity_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted activity of every held-out window."""
    model, data = fit_activity_tree(labelled_points(spark, data_dir))
    return tree_predictions(model, data)


def activity_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out windows per true and predicted activity of the fitted tree."""
    model, data = fit_activity_tree(labelled_points(spark, data_dir))
    return tree_predictions(model, data).groupBy("activity_id", "predicted_id").agg(
        F.count(F.lit(1)).alias("windows")
    )


def _rules(spark: SparkSession, data_dir: str, model) -> DataFrame:
    names = read_table(spark, data_dir, "feature_names").select(
        "feature_no", stripped("name").alias("feature_name")
    )
    return trees.tree_nodes(spark, model).join(names, "feature_no", "left").select(
        "node_id", "depth", "is_leaf", "feature_no", "feature_name", "threshold", "predicted_id",
        "train_points",
    )


def activity_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree, one row per node."""
    model, _ = fit_activity_tree(labelled_points(spark, data_dir))
    return _rules(spark, data_dir, model)


def _linear_factor(points: DataFrame) -> linear.Factor:
    train = points.where(F.col("split") == "train")
    return linear.qr_factor(train, "features", "label", FEATURE_COUNT)


def _weights_table(spark: SparkSession, data_dir: str, weights) -> DataFrame:
    rows = [(i + 1, float(w)) for i, w in enumerate(weights)]
    table = spark.createDataFrame(rows, "feature_no int, weight double")
    names = read_table(spark, data_dir, "feature_names").select("feature_no", stripped("name").alias("feature_name"))
    return table.join(names, "feature_no", "left").select("feature_no", "feature_name", "weight")


def window_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least-squares weights of the label on the 561 features."""
    weights = linear.least_squares(_linear_factor(labelled_points(spark, data_dir)), FEATURE_COUNT)
    return _weights_table(spark, data_dir, weights)


def window_linear_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights by full-batch gradient descent with a decaying step (1e-8)."""
    weights, iterations = linear.gradient_descent(
        _linear_factor(labelled_points(spark, data_dir)), FEATURE_COUNT, GD_STEP, GD_ITERATIONS
    )
    rows = [(i + 1, float(w), int(iterations)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "feature_no int, weight double, iterations int")


def _scores(points: DataFrame, weights) -> DataFrame:
    prediction = linear.dot_with(F.col("features"), weights)
    return points.where(F.col("split") == "test").select(
        "window_id", "label", prediction.alias("prediction"),
        (prediction - F.col("label")).alias("residual"),
    )


def window_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out windows scored with the least-squares weights."""
    points = labelled_points(spark, data_dir)
    weights = linear.least_squares(_linear_factor(points), FEATURE_COUNT)
    return _scores(points, weights)


def activity_linear_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five regression metrics of the least-squares model on held-out subjects. The weights
    and the test predictions are written to ``weights`` and ``predictions`` in ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, "activity-regression")
    points = labelled_points(spark, data_dir)
    weights = linear.least_squares(_linear_factor(points), FEATURE_COUNT)
    write_table(_weights_table(spark, data_dir, weights), f"{out_dir}/weights", "weights")
    predictions = write_table(_scores(points, weights), f"{out_dir}/predictions", "predictions")
    return regression_metrics(predictions).withColumnRenamed("rows", "test_rows")

