"""Turn raw documents into packed training sequences.

Every stage reads what the one before it has written: documents of low quality go, lines
of page furniture and then ruined documents go, one document of each group of near
copies stays, personal data is masked, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.llm.packing import pack_documents
from fieldlab.llm.personal_data import find_personal_data
from fieldlab.llm.quality_classifier import classify_quality
from fieldlab.llm.quality_rules import apply_quality_rules
from fieldlab.llm.similarity_join import similar_documents
from fieldlab.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier thinks bad."""
    scores = classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.where("score < 0.5").select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that fail the quality rules."""
    judged = apply_quality_rules(docs, carried=("lang", "source")).where("kept")
    return judged.select("doc_id", F.col("cleaned").alias("text"), "lang", "source", F.length("cleaned").cast("long").alias("n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(COLUMNS)
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Rows that repeat an id and its text are one document.
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in the place of every piece of personal data."""
    masked = find_personal_data(docs, mask=True).withColumn("text", F.col("personal.masked"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
