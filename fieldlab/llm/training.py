"""Fit classifiers with Spark ML on a bounded, repeatable sample of labelled rows."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most.
TRAINING_ROWS = 200_000


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds).cast("int")


def bounded_sample(rows: DataFrame, key: str, most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` rows at most, chosen by the hash of ``key``; all if there are fewer."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < int((1 << 20) * most / count))


def assembled(rows: DataFrame, features: list[str], to: str = "features") -> DataFrame:
    """Add a vector of the named numeric columns; nulls count as 0."""
    filled = rows.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features})
    return VectorAssembler(inputCols=features, outputCol=to).transform(filled)


def boosted_margin(labelled: DataFrame, rows: DataFrame, features: list[str], trees: int = 20, depth: int = 4, seed: int = 7) -> DataFrame:
    """``rows`` with ``boosted``, the probability of label 1 by gradient-boosted trees.

    Without rows of both labels there is nothing to learn: the score is then the share
    of label 1, or 0.5 without labelled rows.
    """
    label = labelled.agg(F.avg("label"), F.count("label")).first()
    if not label[1] or label[0] in (0.0, 1.0):
        return rows.withColumn("boosted", F.lit(0.5 if label[0] is None else float(label[0])))
    vectors = assembled(labelled.where("label is not null"), features).select("features", F.col("label").cast("double").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=64, stepSize=0.2).fit(vectors)
    scored = model.transform(assembled(rows, features)).withColumn("boosted", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")
