"""Cleans the documents and packs them for training: each stage reads what the one before it wrote.

``run`` applies all STAGES to a folder's documents. Stages that filter keep
the documents' columns; the last returns the packed pieces with their tokens.
Null texts count as empty and are kept until packing, which turns an empty
text into its end mark. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm import decontaminate, packing, pii, simhash_dedup, toxicity
from patronflow.llm.common import numbered, read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the sentence model finds toxic; it learns from the folder's labels."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where("score < 0.5").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first stored, of each group of near-duplicates."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.text").alias("text"))
    groups = simhash_dedup.near_duplicate_groups(texts, id_col="row")
    kept = groups.where("id = component_id").select(F.col("id").alias("row"))
    return rows.join(kept, "row").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.text").alias("text"))
    leaks = decontaminate.find_leaks(texts, read_table(spark, sf_dir, "benchmark"), id_col="row")
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind; ``n_chars`` follows the text."""
    clean = pii.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences of power-of-two lengths."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("benchmark_decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the folder's documents after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
