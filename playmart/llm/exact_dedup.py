"""Exact deduplication with a disk-backed keyed state that never expires.

Every document is announced to a streaming aggregation by the digest of its
normalised text. For each digest the state (kept by RocksDB on disk and
checkpointed to shared storage) holds how often it was seen, the stable
identifier of the document that stays and the locator of its content: file and
row. Announcing more documents later continues the same state. Digests seen
more than once are hits; for those alone the full texts are compared, so two
texts count as copies only when every byte is equal.

Texts are equal when identical after lower-casing the letters A-Z; a missing
text counts as empty. The document with the largest identifier stays. Rows that
also share the identifier are told apart by their locator, so exactly one row of
a group stays. An identifier that is NULL ranks below all others. Only the
identifier and text columns are used; other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Many small stores would otherwise each reserve megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Identifier, locator, digest and normalised text of each row of ``docs``, which must be read from files."""
    meta = docs.metadataColumn("_metadata")
    rows = docs.select(
        docs[id_col].alias("id"),
        meta["file_path"].alias("file"),
        meta["row_index"].alias("row"),
        normalised(docs[text_col]).alias("text"),
    )
    return rows.withColumn("digest", digest(F.col("text")))


def announce(spark: SparkSession, arrivals: str, state: str) -> None:
    """Add the rows below ``arrivals`` that the state has not seen yet to the state in folder ``state``."""
    stream = spark.newSession()
    for key, value in STATE_OPTIONS.items():
        stream.conf.set(key, value)
    stream.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    seen = (
        stream.readStream.schema("id long, file string, row long, digest binary")
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "file", "row")).alias("keeper"), F.count(F.lit(1)).alias("n"))
    )
    query = (
        seen.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def known_digests(spark: SparkSession, state: str) -> DataFrame:
    """What the state holds: digest, keeper (id, file, row) and the number of rows seen."""
    held = spark.read.format("statestore").load(state)
    keeper, n = held.schema["value"].dataType.names
    return held.select("key.digest", F.col("value")[keeper].alias("keeper"), F.col("value")[n].alias("n"))


def find_copies(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: id, file, row, digest, keep_id, group_size and kept."""
    run_dir = new_run_dir(spark, "exact-dedup")
    arrivals, state = f"{run_dir}/arrivals", f"{run_dir}/state"
    rows = located(docs, id_col, text_col, digest)
    rows.select(F.col("id").cast("long").alias("id"), "file", "row", "digest").write.parquet(arrivals)
    announce(spark, arrivals, state)

    hits = known_digests(spark, state).where("n > 1").select("digest")
    # Grouping by the text compares all its bytes. Copies are combined before the
    # exchange, so a group of any size reaches it as one row from each task.
    groups = (
        rows.join(hits, "digest", "left_semi")
        .groupBy("text")
        .agg(
            F.max(F.struct(F.col("id").cast("long").alias("id"), "file", "row")).alias("keeper"),
            F.count(F.lit(1)).alias("n"),
        )
        .withColumn("digest", digest(F.col("text")))
    )
    stored = f"{run_dir}/groups"
    shared = groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max(F.struct("keeper", "n")).alias("group")
    )
    shared.write.parquet(stored)
    shared = spark.read.parquet(stored)
    announced = spark.read.parquet(arrivals)
    whole = announced.join(shared.where("texts = 1").select("digest", "group"), "digest", "left")
    clashing = shared.where("texts > 1").select("digest")
    if not clashing.isEmpty():
        # Different texts under one digest: take the group from the text itself.
        by_text = (
            rows.join(clashing, "digest", "left_semi")
            .join(groups.select("text", F.struct("keeper", "n").alias("group")), "text")
            .select("digest", F.col("id").cast("long").alias("id"), "file", "row", "group")
        )
        whole = whole.join(clashing, "digest", "left_anti").unionByName(by_text)
    alone = F.col("group").isNull()
    return whole.select(
        "id",
        "file",
        "row",
        "digest",
        F.when(alone, F.col("id")).otherwise(F.col("group.keeper.id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group.n")).cast("long").alias("group_size"),
        (alone | ((F.col("group.keeper.file") == F.col("file")) & (F.col("group.keeper.row") == F.col("row")))).alias("kept"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies: of equal texts one row stays, with all its columns."""
    dropped = find_copies(spark, docs, id_col, text_col).where("not kept").select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    meta = docs.metadataColumn("_metadata")
    at = (meta["file_path"] == dropped["_file"]) & (meta["row_index"] == dropped["_row"])
    return docs.join(dropped, at, "left_anti")
