"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlab.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b), each vertex with the smallest vertex that it is connected to.

    Labels spread along edges and then jump to their label's label, so that the number
    of rounds follows the logarithm of the longest path. Each round is written to the
    shared folder. Loops, repeated edges and either direction are fine; edges with a
    null are ignored.
    """
    # Written once: both directions must come from the same edges, also if a lost task runs again.
    edges = materialize(edges.where("a is not null and b is not null"), "links")
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    discard(edges)
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "vertex"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["vertex"]).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, labels["vertex"] == near["a"]).select("vertex", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("vertex").alias("label"), F.col("label").alias("further"))
        before, labels = labels, materialize(spread.join(jump, "label", "left").select("vertex", "old", F.least("label", "further").alias("label")), "labels")
        discard(before)
        if labels.where("label != old").isEmpty():
            discard(both)
            return labels.select("vertex", F.col("label").alias("component"))
