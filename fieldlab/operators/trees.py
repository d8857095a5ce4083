"""Decision trees: fitting a multiclass tree on array features and listing a
fitted tree as a table of nodes."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_vectors(points: DataFrame, features: str = "features") -> DataFrame:
    """Replace an array<double> feature column by an ML vector column."""
    return points.withColumn(features, array_to_vector(F.col(features)))


def fit_tree(train: DataFrame, label: str = "label", features: str = "features",
             impurity: str = "gini", max_depth: int = 5, max_bins: int = 32,
             seed: int = 42) -> DecisionTreeClassificationModel:
    """A classification tree over continuous features (labels 0..k-1)."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, seed=seed,
    ).fit(train)


def predicted_class(class_offset: int = 1) -> Column:
    """The class id of a transformed row, whose prediction counts from 0."""
    return (F.col("prediction") + class_offset).cast("int")


NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("feature_no", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("predicted_id", T.IntegerType()),
        T.StructField("train_points", T.LongType()),
    ]
)


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, class_offset: int = 1) -> DataFrame:
    """One row per node of a fitted tree, numbered 1 for the root and 2k, 2k + 1
    for the children of node k. A point goes left when
    features[feature_no - 1] <= threshold. The tree is model-sized (at most
    2^(depth+1) - 1 nodes), so it is read on the driver."""
    rows = []
    stack = [(model._java_obj.rootNode(), 1, 0)]
    while stack:
        node, node_id, depth = stack.pop()
        stats = list(node.impurityStats().stats())
        prediction = int(node.prediction()) + class_offset
        points = int(round(sum(stats)))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            rows.append((node_id, depth, False, int(split.featureIndex()) + 1, float(split.threshold()),
                         prediction, points))
            stack.append((node.leftChild(), 2 * node_id, depth + 1))
            stack.append((node.rightChild(), 2 * node_id + 1, depth + 1))
        else:
            rows.append((node_id, depth, True, None, None, prediction, points))
    return spark.createDataFrame(sorted(rows), NODE_SCHEMA)
