"""Audit how far the vocabularies of sources diverge from each other and from their language.

The chance of a term in a source is its smoothed share of the source's terms, in whole
billionths, so that all sums are exact. Each source is compared with every other source
of its language over all terms that the language keeps. That work is a cube of sources,
sources and terms: a task owns one cell, a block of sources against another block over a
slab of terms, and adds up the cell's divergences. The cells along the term axis are then
added together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlab.llm.terms import term_counts
from fieldlab.session import materialize

#: Sources and terms along the edges of a cell, about.
BLOCK_SOURCES = 32
SLAB_TERMS = 8192


def chance(count: Column | str, total: Column | str) -> Column:
    """1 + floor(10**9 * (count + 1) / total), exactly; 10**9 + 1 at most."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    share = F.call_function("div", (wide(count) + F.lit(1).cast("decimal(1,0)")) * F.lit(10**9).cast("decimal(10,0)"), wide(total))
    return F.lit(1) + share


def cell_divergences(chances: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row p of ``chances`` and q of ``others``: the sum of floor((p - q)**2 / q)."""
    return np.array([((others - p) ** 2 // others).sum(1) for p in chances]).reshape(len(chances), len(others))


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """The divergences of one cell, for both orders of its blocks' sources."""
    filled = np.repeat(rows["unseen"].to_numpy()[:, None], rows["terms"].iloc[0], 1)
    for chances, places, seen in zip(filled, rows["places"], rows["chances"]):
        if places is not None:
            chances[places] = seen
    low, high = (np.flatnonzero(rows["side"] == side) for side in (0, 1))
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    names, out = rows["source"].to_numpy(), []
    for a, b in [(low, low)] if within else [(low, high), (high, low)]:
        sums = cell_divergences(filled[a], filled[b])
        out.append(pd.DataFrame({"source": np.repeat(names[a], len(b)), "item": np.tile(names[b], len(a)), "value": sums.reshape(-1)}))
    pairs = pd.concat(out)
    return pairs[pairs["source"] != pairs["item"]].assign(lang=rows["lang"].iloc[0])


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How each source of each language differs, as (lang, source, part, item, value, rank).

    Part ``pair`` has the source's divergence from every other source of the language;
    part ``term`` the ``top_terms`` terms that it favours most against its language. A
    language keeps the terms of at least ``least_documents`` of its documents. Ranks
    start at 1, by falling value, then by item.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared like others; without kept terms, all its divergences are 0. Repeated rows
    count as often as they occur, and an empty table gives an empty result.
    """
    named = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = materialize(term_counts(named, ["lang", "source"]), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("occurrences").alias("lang_occurrences"), F.sum("documents").alias("documents"))
    kept = materialize(kept.where(F.col("documents") >= least_documents).drop("documents"), "kept-terms")

    found = counts.join(kept, ["lang", "term"])
    sources = named.select("lang", "source").distinct().join(found.groupBy("lang", "source").agg(F.sum("occurrences").alias("own")), ["lang", "source"], "left")
    languages = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    languages = languages.join(kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_occurrences").alias("all")), "lang", "left").fillna(0)
    # Without kept terms no chance is asked for, but 0 must not divide.
    total = lambda n: F.greatest(F.col(n) + F.col("kept"), F.lit(1))
    languages = materialize(languages.select("lang", "kept", total("all").alias("lang_total"), F.ceil(F.col("sources") / BLOCK_SOURCES).alias("blocks"), F.greatest(F.ceil(F.col("kept") / SLAB_TERMS), F.lit(1)).alias("slabs")), "languages")
    sources = sources.fillna(0).join(languages, "lang").select("lang", "source", "blocks", "slabs", total("own").alias("total"), F.pmod(F.xxhash64("source"), "blocks").alias("block"))
    sources = materialize(sources.withColumn("unseen", chance(F.lit(0), "total")), "sources")

    slab = F.pmod(F.xxhash64("term"), "slabs").alias("slab")
    placed = kept.join(languages.select("lang", "slabs", "lang_total"), "lang").select("lang", "term", slab, chance("lang_occurrences", "lang_total").alias("usual"))
    placed = materialize(placed.withColumn("place", F.row_number().over(Window.partitionBy("lang", "slab").orderBy("term")) - 1), "places")
    seen = counts.join(placed, ["lang", "term"]).join(sources.select("lang", "source", "total"), ["lang", "source"])
    seen = materialize(seen.select("lang", "source", "term", "slab", "place", "usual", chance("occurrences", "total").alias("chance")), "chances")

    slices = seen.groupBy("lang", "source", "slab").agg(F.collect_list(F.struct("place", "chance")).alias("s")).select("lang", "source", "slab", F.col("s.place").alias("places"), F.col("s.chance").alias("chances"))
    slabs = sources.select("*", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)).alias("slab")).join(placed.groupBy("lang", "slab").agg(F.count("*").alias("terms")), ["lang", "slab"], "left").fillna(0)
    sides = slabs.join(slices, ["lang", "source", "slab"], "left").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = sides.select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "slab", (F.col("block") > F.col("other")).cast("int").alias("side"), "source", "unseen", "terms", "places", "chances")
    partial = cells.groupBy("lang", "low", "high", "slab").applyInPandas(_cell, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    excess = F.col("chance") - F.col("usual")
    favoured = seen.where(excess > 0).select("lang", "source", F.col("term").alias("item"), F.call_function("div", excess * excess, F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").union(ranked(favoured, "term").where(F.col("rank") <= top_terms))
