"""Preparing a corpus for training: from raw documents to token ids.

Each stage reads what the one before it wrote: toxic documents go, then all but
one of every group of near duplicates, then documents that hold benchmark items;
personal data is masked in what is left, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import bpe, contamination, personal, simhash, toxicity
from campusflow.llm.storage import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones does not reject."""
    return toxicity.without_toxic(docs, read_corpus(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.decontaminated(docs, read_corpus(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and their length counted again."""
    masked = personal.masked(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), verify=True)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids", "exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents under ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
