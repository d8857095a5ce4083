"""Evaluation of scored tables: accuracy, error rate, exact area under the ROC
curve and regression metrics, each as one distributed aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlab.operators.scan import DEFAULT_WIDTH, with_running_before


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct rows and their share (NULL for no rows), also in percent."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    )
    share = F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    return agg.select("rows", "correct", share.alias("accuracy"), (share * 100).alias("accuracy_percent"))


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows and the share whose prediction differs from the label, any class count."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) != F.col(prediction)).alias("wrong"),
    )
    return agg.select("rows", F.when(F.col("rows") > 0, F.col("wrong") / F.col("rows")).alias("error"))


def area_under_roc_integral(
    scored: DataFrame, keys: Sequence[str], score: str, label: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Exact area under the ROC curve per key for integral scores: the chance that
    a random positive outscores a random negative, ties counting one half.

    Rows are first reduced to counts per distinct score, then the negatives below
    each score come from a range-split running sum, so neither a hot key nor a
    wide score range lands in one task. NULL when a class is empty.
    """
    keys = list(keys)
    per_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(*keys, F.col(score).cast("long").alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )
    below = with_running_before(per_score, keys, "_s", "_neg", "sum", "_below", width)
    wins = F.col("_pos") * (F.coalesce(F.col("_below"), F.lit(0)) + F.col("_neg") * F.lit(0.5))
    agg = below.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    if keys:  # a key without any score has no positives and no negatives
        agg = scored.select(*keys).distinct().join(agg, keys, "left").fillna(0, ["positives", "negatives"])
    return agg.select(
        *keys,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("area_under_roc"),
    )


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, MSE, RMSE, MAE, R2 = 1 - SSE/SST, and explained variance defined as
    the mean of (prediction - mean label)^2, not a ratio. NULL without rows; R2
    also NULL when SST is 0."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    first = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean_y"),
        F.sum((p - y) * (p - y)).alias("sse"),
        F.sum(F.abs(p - y)).alias("sae"),
        F.sum(y * y).alias("syy"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
        F.sum(y).alias("sy"),
    )
    n = F.col("n")
    sst = F.col("syy") - F.col("sy") * F.col("mean_y")
    # sum((p - m)^2) = sum(p^2) - 2 m sum(p) + n m^2
    sev = F.col("spp") - F.lit(2.0) * F.col("mean_y") * F.col("sp") + n * F.col("mean_y") * F.col("mean_y")
    has = n > 0
    return first.select(
        n.alias("rows"),
        F.when(has, F.col("sse") / n).alias("mse"),
        F.when(has, F.sqrt(F.col("sse") / n)).alias("rmse"),
        F.when(has, F.col("sae") / n).alias("mae"),
        F.when(has & (sst != 0), F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        F.when(has, sev / n).alias("explained_variance"),
    )
