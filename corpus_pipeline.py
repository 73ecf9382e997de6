"""Cleaning a document corpus and packing it for training, stage by stage.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the last one returns the packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallmetrics.llm.decontamination import without_benchmark_text
from mallmetrics.llm.near_duplicates import without_near_duplicates
from mallmetrics.llm.packing import pack_documents, read_tokenizer
from mallmetrics.llm.secret_scan import with_masked_secrets
from mallmetrics.llm.tables import corpus_table, kept_table
from mallmetrics.llm.toxicity import fit_toxicity, training_rows, without_toxic_text


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, doesn't reject."""
    return without_toxic_text(docs, fit_toxicity(training_rows(docs, corpus_table(spark, sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_text(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the name of its kind in place of every secret."""
    return with_masked_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, packed into training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in folder `sf_dir`; each stage's result is written before the next reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
