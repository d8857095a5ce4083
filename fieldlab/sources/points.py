"""Labelled points as text: dense space-separated lines and sparse LIBSVM lines.

Writers format values inside the JVM and write one line per point; readers
parse lines with array functions, so neither side passes rows through Python.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def dense_line(features: Column, label: Column) -> Column:
    """'f1 f2 ... fn label': the feature values as written by Spark's cast to text
    (shortest form for floats), then the label."""
    values = F.transform(features, lambda x: x.cast("string"))
    return F.concat_ws(" ", F.array_join(values, " "), label.cast("string"))


def write_dense_points(points: DataFrame, path: str, features: str = "features",
                       label: str = "label", partition_by: str | None = None) -> None:
    """Write one line per point (features, then label). With ``partition_by``,
    each value goes to its own folder and only folders present in ``points`` are
    overwritten, so writing one split leaves the others untouched."""
    lines = points.select(
        dense_line(F.col(features), F.col(label)).alias("value"),
        *([partition_by] if partition_by else []),
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_dense_points(spark: SparkSession, path: str, label_at: str = "last") -> DataFrame:
    """Parse dense text points into (label double, features array<double>).

    ``label_at='last'`` takes the last value as the label; ``'first'`` takes the
    first, as a reader of label-first files would. Surrounding white space is
    ignored and empty lines give no row.
    """
    if label_at not in ("last", "first"):
        raise ValueError("label_at must be 'last' or 'first'")
    text = spark.read.text(path).select(F.trim(F.col("value")).alias("line"))
    values = F.transform(F.split(F.col("line"), r"\s+"), lambda t: t.cast("double"))
    parsed = text.where(F.col("line") != "").select(values.alias("v"))
    n = F.size("v")
    if label_at == "last":
        return parsed.select(F.element_at("v", -1).alias("label"), F.slice("v", 1, n - 1).alias("features"))
    return parsed.select(F.element_at("v", 1).alias("label"), F.slice("v", 2, n - 1).alias("features"))


def libsvm_line(features: Column, label: Column) -> Column:
    """'label i:v ...' with 1-based ascending indices and zero values omitted."""
    pairs = F.transform(
        features,
        lambda x, i: F.when(x != 0, F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"))),
    )
    return F.concat_ws(" ", label.cast("string"), F.array_join(F.filter(pairs, lambda p: p.isNotNull()), " "))


def write_libsvm_points(points: DataFrame, path: str, features: str = "features",
                        label: str = "label") -> None:
    """Write sparse LIBSVM text lines."""
    points.select(libsvm_line(F.col(features), F.col(label)).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def read_libsvm_points(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM text with a fixed feature count as (label, dense features)."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select("label", vector_to_array("features").alias("features"))
