"""Score texts for toxicity with gradient-boosted trees over dense features.

Labelled documents are split by purpose: one part teaches a lexicon of word stems that
toxic texts use, another the trees, a third the isotonic calibration of their output.
The features are densities of the lexicon's stems, how near they stand to a second
person, and the rates of capitals, punctuation and obfuscated spelling.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.training import TRAINING_ROWS, boosted_margin, bounded_sample
from fieldlab.session import materialize

#: Stems are beginnings of words of these lengths in bytes, which endings may follow.
STEMS = range(4, 11)
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = {b"you", b"your", b"yours", b"u", b"du", b"dich", b"dir", b"dein", b"ihr", b"tu", b"toi", b"te", b"vous", b"votre", b"ti", b"usted", b"tus"}
#: Digits and signs that stand for letters, and marks that enclose words.
PLAIN = bytes.maketrans(b"013457@$\"'()[]*_-.,;:!?", b"oleastas" + b" " * 15)
DISGUISED = re.compile(rb"[0-9@$*](?<=[a-z].)(?=[a-z])")
CAPITALS = bytes(range(65, 91))
NOT_CAPITALS = bytes(i for i in range(256) if i not in CAPITALS)
NOT_LOUD = bytes(i for i in range(256) if i not in b"!?")

FEATURES = ["stems", "stem_density", "most_telling", "telling_density", "near_second_person", "capitals", "loudness", "disguised", "log_words"]


class Lexicon:
    """Weights of stems; ``starts`` holds how words begin that may have one."""

    def __init__(self, weights: dict[bytes, float]) -> None:
        self.weights = weights
        self.starts = frozenset(stem[: STEMS[0]] for stem in weights)

    def weight(self, word: bytes) -> float:
        """The largest weight of the word's stems, or 0."""
        return max(self.weights.get(word[:n], 0.0) for n in STEMS)


def words(text: str | None) -> list[bytes]:
    """The words of a text in plain lower-case spelling."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(PLAIN).split()


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The stems whose documents, of (text, label), are most often toxic, with log odds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label)].update({w[:n] for w in set(words(text)) for n in STEMS if n <= len(w)})
            yield pd.DataFrame([(s, seen[1][s], n + seen[1][s]) for s, n in (seen[0] | Counter(dict.fromkeys(seen[1], 0))).items()] + [(s, n, n) for s, n in seen[1].items() if s not in seen[0]], columns=["stem", "toxic", "documents"])

    totals = labelled.agg(F.sum("label"), F.count("label")).first()
    if not totals[0]:
        return Lexicon({})
    odds = math.log(totals[0] / (totals[1] - totals[0] + 1))
    stems = labelled.select("text", "label").mapInPandas(count, "stem binary, toxic long, documents long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    telling = F.log(F.col("toxic") / (F.col("documents") - F.col("toxic") + 0.5)) - odds
    # A few occurrences must be almost all toxic; more of them prove a weaker link.
    best = stems.where("toxic >= 3").withColumn("weight", telling).where("weight > 2 and weight * toxic > 14")
    return Lexicon({bytes(r["stem"]): r["weight"] for r in best.collect()})


def measures(text: str | None, lexicon: Lexicon) -> list[float]:
    """The features of one text."""
    data, tokens = (text or "").encode("utf-8", "surrogatepass"), words(text)
    n, size = len(tokens) or 1, len(data) or 1
    starts = lexicon.starts
    hits = [(i, weight) for i, w in enumerate(tokens) if w[: STEMS[0]] in starts and (weight := lexicon.weight(w))]
    near = sum(any(w in SECOND_PERSON for w in tokens[max(0, i - 3) : i + 4]) for i, _ in hits)
    total = sum(w for _, w in hits)
    return [
        float(len(hits)), len(hits) / n, max((w for _, w in hits), default=0.0), total / n, near / n,
        len(data.translate(None, NOT_CAPITALS)) / size, len(data.translate(None, NOT_LOUD)) / size, len(DISGUISED.findall(data.lower())) / n, math.log1p(n),
    ]


def measures_column(text: Column | str, lexicon: Lexicon) -> Column:
    """`measures` as an array column."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t, lexicon) for t in texts], dtype=object)

    return measure(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, part: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability of toxicity, for every document.

    ``labels`` (doc_id, toxic) teaches the model. ``part`` numbers the documents' parts:
    1 and 2 teach the lexicon, 3 the trees, 4 the calibration, and labels of all other
    parts are never used. At most ``training_rows`` labelled documents are learnt from.
    Null and empty texts have no hits and are scored like others; without labels every
    score is 0.5.
    """
    documents = documents.select("doc_id", "text", part.alias("part"))
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    teaching = bounded_sample(known.withColumn("part", part).where("part between 1 and 4"), "doc_id", training_rows).persist()
    # There are ``training_rows`` labels at most, so they go to the texts, not the other way.
    lexicon = learn_lexicon(documents.drop("part").join(F.broadcast(teaching.where("part <= 2")), "doc_id"))
    measured = documents.select("doc_id", measures_column("text", lexicon).alias("m"))
    measured = materialize(measured.select("doc_id", *(F.col("m")[i].alias(f) for i, f in enumerate(FEATURES))), "measures")
    taught = measured.join(teaching, "doc_id")
    scored = boosted_margin(taught.where("part = 3"), measured, FEATURES, depth=3)
    checked = scored.join(teaching.where("part = 4"), "doc_id").select("label", F.col("boosted").alias("features"))
    if checked.isEmpty():
        teaching.unpersist()
        return scored.select("doc_id", F.col("boosted").alias("score"))
    calibrated = IsotonicRegression(featuresCol="boosted", labelCol="label").fit(checked.withColumnRenamed("features", "boosted")).transform(scored)
    teaching.unpersist()
    # The steps of the calibration leave ties, which the trees' own order breaks.
    return calibrated.select("doc_id", (0.98 * F.col("prediction") + 0.02 * F.col("boosted")).alias("score"))
