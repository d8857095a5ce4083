"""Tell good documents from bad by co-training two classifiers on separate views.

One classifier sees measures of the text, the other the page's metadata: language,
source, length and layout. In each round both are fitted, and each hands the documents
that it is surest of, with its own labels, to the other. At the end a third regression,
fitted on the true labels alone, calibrates and combines the two.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.training import TRAINING_ROWS, assembled, bounded_sample
from fieldlab.session import materialize, rows_per_batch

TEXT_VIEW = ["marks", "capitals", "digits", "loudness", "distinct_words", "repeated_words", "word_length", "bars", "log_words"]
SOURCE_BUCKETS = 16
PAGE_VIEW = ["log_chars", "log_lines", "log_line_length", *(f"lang_{i}" for i in range(8)), *(f"source_{i}" for i in range(SOURCE_BUCKETS))]
#: A pseudo-label is handed on when its probability is at least this.
SURE = 0.98
#: Texts that a task holds at once to measure them.
TEXTS_AT_ONCE = 1000

REST = {name: bytes(i for i in range(256) if i not in keep) for name, keep in {
    "marks": b"#*$%&<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "loudness": b"!", "bars": b"|",
}.items()}


def text_measures(text: str | None) -> list[float]:
    """The text view of one document, in the order of `TEXT_VIEW`."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, size = data.split(), len(data) or 1
    n = len(words) or 1
    share = {name: len(data.translate(None, rest)) / size for name, rest in REST.items()}
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    return [share["marks"], share["capitals"], share["digits"], share["loudness"], len(set(words)) / n, again, size / n, share["bars"], math.log1p(len(words))]


def text_view(text: Column | str) -> Column:
    """`text_measures` as an array column."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts], dtype=object)

    return measure(text)


def page_view() -> list[Column]:
    """The metadata view: columns of (text, lang, source), in the order of `PAGE_VIEW`."""
    chars = F.coalesce(F.length("text"), F.lit(0))
    lines = F.coalesce(chars - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    bucket = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    return [
        F.log1p(chars).alias("log_chars"), F.log1p(lines).alias("log_lines"), F.log1p(chars / lines).alias("log_line_length"),
        *((bucket("lang", 8) == i).cast("double").alias(f"lang_{i}") for i in range(8)),
        *((bucket("source", SOURCE_BUCKETS) == i).cast("double").alias(f"source_{i}") for i in range(SOURCE_BUCKETS)),
    ]


def _fitted(rows: DataFrame, features: list[str], label: str):
    """A function that adds ``to``, the probability of label 1 by a logistic regression."""
    model = LogisticRegression(labelCol=label, regParam=0.001, maxIter=50).fit(assembled(rows, features))
    return lambda other, to: model.transform(assembled(other, features)).withColumn(to, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def classify_quality(documents: DataFrame, labels: DataFrame, rounds: int = 2, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, the probability that each document is good by its text, by its page
    and by both (``text_score``, ``page_score``, ``score``).

    ``labels`` (doc_id, quality 0 or 1) covers some documents; at most ``training_rows``
    labelled and as many unlabelled documents are learnt from. Null texts count as empty,
    null languages and sources as values of their own. Without labels of both kinds all
    documents score 1: nothing speaks against them.
    """
    views = documents.select("doc_id", text_view("text").alias("m"), *page_view())
    with rows_per_batch(documents.sparkSession, TEXTS_AT_ONCE):
        views = materialize(views.select("doc_id", *(F.col("m")[i].alias(f) for i, f in enumerate(TEXT_VIEW)), *PAGE_VIEW), "views")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    labelled = bounded_sample(views.join(known, "doc_id"), "doc_id", training_rows).persist()
    if labelled.select("label").distinct().count() < 2:
        labelled.unpersist()
        return views.select("doc_id", *(F.lit(1.0).alias(c) for c in ("text_score", "page_score", "score")))
    pool = bounded_sample(views.join(known, "doc_id", "left_anti"), "doc_id", training_rows).persist()
    handed = {"text": labelled, "page": labelled}
    fit = lambda: (_fitted(handed["text"], TEXT_VIEW, "label"), _fitted(handed["page"], PAGE_VIEW, "label"))
    by_text, by_page = fit()
    for _ in range(rounds):
        guessed = by_page(by_text(pool, "text_score"), "page_score")
        sure = lambda score: guessed.where((F.col(score) >= SURE) | (F.col(score) <= 1 - SURE)).withColumn("label", F.round(score)).drop("text_score", "page_score")
        handed = {"text": labelled.unionByName(sure("page_score")), "page": labelled.unionByName(sure("text_score"))}
        by_text, by_page = fit()
    both = lambda rows: by_page(by_text(rows, "text_score"), "page_score")
    logits = lambda rows: rows.withColumns({f"{v}_logit": F.log((F.col(f"{v}_score") + 1e-6) / (1 + 1e-6 - F.col(f"{v}_score"))) for v in ("text", "page")})
    combined = _fitted(logits(both(labelled)), ["text_logit", "page_logit"], "label")
    labelled.unpersist()
    pool.unpersist()
    return combined(logits(both(views)), "score").select("doc_id", "text_score", "page_score", "score")
