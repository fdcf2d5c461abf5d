"""Shards of nearly equal bytes from groups that must not be divided.

Karmarkar-Karp differencing: a partial partition is a tuple of shard sums. The
two partial partitions with the largest spread are combined again and again,
the largest sums of one with the smallest of the other, so that differences
cancel out. Each task reduces the groups dealt to it to a single partition, and
the tasks' partitions, one row of sums each, are combined in the same way.

Documents with equal texts form a group and stay together, however many they
are; a group larger than an even share fills a shard beyond it. The size of a
document is its text's UTF-8 bytes plus an overhead; a missing text has none and
shares no group with empty texts. Only the identifier and text columns are used.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.session import new_run_dir


def difference(sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Combine partitions into one; returns its sums and, for each given partition, the shard of each of its parts."""
    n, shards = len(sums), len(sums[0])
    heap, merges, held = [], [], list(sums)
    for i, x in enumerate(held):
        heapq.heappush(heap, (int(x.min()) - int(x.max()), i))
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        # Part i of the new partition is part i of ``a`` and part turned[i] of ``b``.
        turned = np.empty(shards, np.int32)
        turned[np.argsort(held[a], kind="stable")] = np.argsort(-held[b], kind="stable")
        both = held[a] + held[b][turned]
        held[a] = held[b] = None
        merges.append((a, b, turned))
        held.append(both)
        heapq.heappush(heap, (int(both.min()) - int(both.max()), len(held) - 1))
    # Follow the merges back: where[k][i] is the final shard of part i of partition k.
    where: list[np.ndarray | None] = [None] * len(held)
    top = heap[0][1]
    where[top] = np.arange(shards, dtype=np.int32)
    for k in range(len(merges) - 1, -1, -1):
        a, b, turned = merges[k]
        mine = where[n + k]
        where[a], other = mine, np.empty(shards, np.int32)
        other[turned] = mine
        where[b], where[n + k] = other, None
    return held[top] if merges else sums[0], np.stack(where[:n])


def assign_groups(sizes: np.ndarray, shards: int, block: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each size and the sums, block by block from the largest sizes down."""
    shard, partial, members = np.zeros(len(sizes), np.int32), [], []
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), block):
        part = order[at : at + block]
        tuples = np.zeros((len(part), shards), np.int64)
        tuples[:, 0] = sizes[part]
        sums, where = difference(list(tuples))
        shard[part] = where[:, 0]
        partial.append(sums)
        members.append(part)
    sums, where = difference(partial)
    for part, to in zip(members, where):
        shard[part] = to[shard[part]]
    return shard, sums


def shard_documents(
    spark: SparkSession,
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 16,
    groups_per_task: int = 100_000,
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (its place in the shard, from 0 without gaps)."""
    run = new_run_dir(spark, "sharding")
    text = docs[text_col]
    rows = docs.select(
        docs[id_col].cast("long").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.unhex(F.coalesce(F.sha2(text, 256), F.lit(""))).alias("group"),
    )
    rows.write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            part, sums = assign_groups(table["bytes"].to_numpy(), shards)
            task = np.full(len(part), TaskContext.get().partitionId())
            for batch in pa.table({"group": table["group"], "task": task, "part": part, "bytes": table["bytes"]}).to_batches():
                yield batch

    tasks = max(1, -(-rows.count() // groups_per_task))
    parts = groups.repartition(tasks, "group").mapInArrow(assign, "group binary, task long, part int, bytes long")
    parts.write.parquet(f"{run}/parts")
    parts = spark.read.parquet(f"{run}/parts")
    # One row of sums for each task and part.
    sums = parts.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).collect()
    held = {task: np.zeros(shards, np.int64) for task in sorted({x["task"] for x in sums})}
    for x in sums:
        held[x["task"]][x["part"]] = x["bytes"]
    where = difference(list(held.values()))[1] if held else np.zeros((0, shards))
    final = [(task, part, int(to[part])) for task, to in zip(held, where) for part in range(shards)]
    final = spark.createDataFrame(final, "task long, part int, shard int")
    final = parts.join(final, ["task", "part"]).select("group", "shard")
    final.write.parquet(f"{run}/groups")
    placed = rows.join(spark.read.parquet(f"{run}/groups"), "group").select("id", "size", "text_crc32", "shard")
    return numbered(placed, f"{run}/placed")


def numbered(placed: DataFrame, folder: str, rows_per_block: int = 50_000) -> DataFrame:
    """Add ``slot``: rows are numbered in blocks of a shard, each block after those before it."""
    spark = placed.sparkSession
    placed.write.parquet(folder)
    placed = spark.read.parquet(folder)
    blocks = max(1, placed.count() // rows_per_block)
    # Repeated rows share a block; the other columns spread rows that share only their identifier.
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    slot = (F.col("before") + F.row_number().over(within) - 1).alias("slot")
    return placed.join(starts, ["shard", "block"]).select("id", "size", "text_crc32", "shard", slot)


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Store ``docs``, whose identifiers must be unique, with one folder for each shard."""
    placed = assigned.select(F.col("id").alias("_id"), F.col("shard").alias("_shard"))
    docs.join(placed, docs[id_col] == placed["_id"]).drop("_id").write.partitionBy("_shard").parquet(folder)
