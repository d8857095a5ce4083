"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``conversations`` as Parquet, and returns one row per document, page or piece
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.llm.bpe import round_trip_column
from fieldlab.llm.conversation_trie import prefix_trie, share_beginnings, turn_sequences
from fieldlab.llm.credentials import find_credentials
from fieldlab.llm.divergence import source_divergence
from fieldlab.llm.language_model import score_corpus
from fieldlab.llm.packing import pack_documents
from fieldlab.llm.personal_data import find_personal_data
from fieldlab.llm.quality_classifier import classify_quality
from fieldlab.llm.quality_rules import apply_quality_rules
from fieldlab.llm.search import search
from fieldlab.llm.similarity_join import similar_documents
from fieldlab.llm.toxicity import score_toxicity
from fieldlab.llm.training import fold
from fieldlab.llm.url_filter import judge_urls
from fieldlab.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of
    each piece's ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the spans that
    exact patterns find, and all spans."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.col("personal.found")[i].alias(f"n_{kind}") for i, kind in enumerate(("email", "ip", "card", "phone"))]
    return found.select("doc_id", *counts, F.sha2(F.encode("personal.base", "utf-8"), 256).alias("base_sha256"), F.col("personal.spans").alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the bytes
    that they decode to."""
    documents = _table(spark, data_dir, "documents")
    tokens = documents.select("doc_id", round_trip_column(spark, "text").alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules and their verdict for every document."""
    return apply_quality_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component among documents that share nine tenths of their
    three-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), width=3, percent=90)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting site rule and verdict for the URL of every page."""
    return judge_urls(_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    part = fold("doc_id", 5)
    scored = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), part)
    return scored.select("doc_id", (part == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learnt from the labels of four fifths."""
    held_out = fold("doc_id", 5) == 0
    scored = classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the whole text of every fiftieth document."""
    return search(_table(spark, data_dir, "documents"), F.col("doc_id") % 50 == 0)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every text under a model of nine tenths of them."""
    return score_corpus(_table(spark, data_dir, "documents"), fold("doc_id", 10) == 0)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from every other source of its language, and the
    200 terms that it favours most."""
    return source_divergence(_table(spark, data_dir, "documents"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: counts by kind, a digest of the spans that exact
    patterns find, and all spans."""
    found = find_credentials(_table(spark, data_dir, "documents"))
    counts = [F.col("credentials.found")[i].alias(f"n_{kind}") for i, kind in enumerate(("assign", "access", "hex"))]
    return found.select("doc_id", *counts, F.sha2(F.encode("credentials.base", "utf-8"), 256).alias("base_sha256"), F.col("credentials.spans").alias("spans"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all beginnings of conversations, after each has taken over up to eight
    turns of the first one of its family of five; one row per beginning."""
    sequences = share_beginnings(turn_sequences(_table(spark, data_dir, "conversations")))
    return prefix_trie(materialize(sequences, "sequences"))
