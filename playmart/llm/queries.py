"""Corpus jobs over the ``documents`` and ``pages`` tables, with their production parameters.

Each takes the session and the folder that holds ``<table>.parquet``, works on the
whole table and returns one row per document, page or piece.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    passages,
    quality_rules,
    secret_scan,
    sharding,
    token_files,
    vector_codes,
    warc,
    whitening,
)
from playmart.session import materialize, new_run_dir


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    found = exact_dedup.find_copies(spark, documents(spark, source))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    packed = packing.pack_documents(spark, documents(spark, source), keep_ids=False)
    return packed.withColumnRenamed("id", "doc_id").drop("ids")


def token_archive(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place, length and checksum."""
    index = token_files.write_token_files(documents(spark, source), new_run_dir(spark, "token-files"))
    return token_files.read_token_files(index).withColumnRenamed("id", "doc_id").drop("ids")


def byte_bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode all documents and decode the ids again, with the checksums of both."""
    return byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, source))).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """A shard for every document: nearly equal bytes in each, equal texts together."""
    placed = sharding.shard_documents(spark, documents(spark, source), shards)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    index = warc.write_archives(pages, new_run_dir(spark, "warc"))
    return warc.read_records(index).withColumnRenamed("id", "page_id").drop("payload")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, by models trained on three quarters of the labelled ones."""
    docs = documents(spark, source)
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one that stays."""
    return near_dedup.near_duplicates(spark, documents(spark, source)).withColumnRenamed("id", "doc_id")


def leaked_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the probability that it is one."""
    return secret_scan.find_secrets(spark, documents(spark, source)).withColumnsRenamed({"id": "doc_id", "path": "source"})


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = documents(spark, source)
    field = quality_rules.fit(docs, spark.read.parquet(f"{source}/labels.parquet"))
    return quality_rules.judge(docs, field).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, source: str, components: int = 32) -> DataFrame:
    """Every complete embedding in whitened coordinates, one row for each component.

    ``deviation`` is NULL where it exceeds a long integer.
    """
    embeddings = spark.read.parquet(f"{source}/embeddings.parquet")
    fitted = whitening.fit(embeddings)
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(x / fitted.total) if fitted.total else 0.0) for x in fitted.values[:components]])
    error = whitening.identity_error(embeddings, fitted, components)
    rows = whitening.whiten(embeddings, fitted, components).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def compressed_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The code of every complete embedding, its squared error, and the error of all embeddings with its label."""
    found = vector_codes.compress(spark, spark.read.parquet(f"{source}/embeddings.parquet"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = materialize(found.rows, "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.array_join(F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def unrepeated_texts(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and the digest of the rest."""
    found = passages.remove_repeats(documents(spark, source))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
