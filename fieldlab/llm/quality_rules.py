"""Clean documents line by line, then reject those that lose too much text.

All of it is Spark expressions over the text of a row, so that nothing is shuffled:
arrays are bound to lambda variables where several steps need them, which keeps each
from being computed more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
MARKS = r"[^#*$%&|<>!]+"
#: A line fails when it has this many column bars, as menus do, or this share of marks.
MENU_BARS = 3
MARK_SHARE = 1 / 12
#: Phrases of page furniture, in lower case.
BOILERPLATE = ["cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved", "enable javascript", "click here", "subscribe to our"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text; none of a null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def repeated_words(tokens: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that the array holds twice or more."""

    def windows(t: Column) -> Column:
        places = F.when(F.size(t) >= width, F.sequence(F.lit(0), F.size(t) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(t, i + k) for k in range(width))))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        found = bound(pairs, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        gaps = lambda at: F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width))))
        return F.aggregate(bound(found, gaps), F.lit(0), lambda a, b: a + b)

    return bound(bound(tokens, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def kept_lines(text: Column) -> Column:
    """The lines of a text that pass the punctuation, navigation and boilerplate rules."""
    listed = "|".join(BOILERPLATE)

    def passes(line: Column, suspect: Column) -> Column:
        marks = lambda m: (F.length(m) <= F.length(line) * MARK_SHARE) & (F.length(m) - F.length(F.replace(m, F.lit("|"), F.lit(""))) < MENU_BARS)
        return bound(F.regexp_replace(line, MARKS, ""), marks) & ~(suspect & F.lower(line).rlike(listed))

    mentioned = bound(F.lower(text), lambda t: reduce(or_, [F.contains(t, F.lit(phrase)) for phrase in BOILERPLATE]))
    return bound(mentioned, lambda suspect: F.filter(F.split(text, "\n", -1), lambda line: passes(line, suspect)))


def apply_quality_rules(documents: DataFrame, least_words: int = 10, most_repeated: float = 0.2, least_kept: float = 0.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """Add counts, ``cleaned`` text and the verdict ``kept`` to ``documents`` (doc_id, text).

    ``base_failed`` marks texts of fewer than ``least_words`` words or with over
    ``most_repeated`` of their words in repeated five-word windows. Of the others, those
    are kept that still have ``least_kept`` of their characters after the failing lines
    are gone. A null or empty text has no words and fails. Other columns of
    the input are returned only if ``carried`` names them; repeated rows are judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    return (
        documents.select("doc_id", *carried, text.alias("text"), words(text).alias("tokens"))
        .select(
            "doc_id",
            *carried,
            "text",
            F.size("tokens").cast("long").alias("n_words"),
            F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
            bound(F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
            F.array_join(kept_lines(F.col("text")), "\n").alias("cleaned"),
        )
        .withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.length("cleaned") >= F.lit(least_kept) * F.length("text")))
    )
