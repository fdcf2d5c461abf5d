"""From raw documents to packed training sequences.

Five stages: documents in no known language go, of exact copies and then of near
duplicates one stays, secrets are masked in the texts, and what is left is packed
into token sequences. Each stage reads what the one before has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from playmart.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(spark, docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and the length brought up to date."""
    return secret_scan.redact(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece and its place in the sequences."""
    return packing.pack_documents(spark, docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("secret masking", without_secrets),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
