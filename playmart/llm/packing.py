"""Packing tokenised documents into training sequences by hierarchical best fit.

Each task tokenises its documents and packs them by best fit among its own open
sequences. Nearly full sequences are final. The others are merged up a tree:
they become items themselves, are dealt out to fewer tasks and packed by best
fit again, until a round saves hardly anything. Only sizes travel up the tree.

A document is its token ids and an end id. One that is longer than a sequence is
cut into pieces of full length and a rest. A missing or empty text is the end id
alone. Rows that share an identifier are packed one by one. Only the identifier
and text columns are used; other columns may have any name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrow import slices, tokenizer_file
from playmart.llm.encoding import text_encoder
from playmart.session import new_run_dir

PIECES = "id long, piece int, start long, length long, ids_crc32 long, ids binary, bin long, offset long"


class OpenBins:
    """Best fit: an item goes to the open sequence with the least room that still takes it."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set while a sequence with room r is open

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes the item, and the item's place there."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bins = self.by_room[room]
            number = bins.pop()
            if not bins:
                self.rooms &= ~(1 << room)
        else:
            room, number = self.capacity, self.next
            self.next += 1
        left = room - size
        if left:
            self.by_room.setdefault(left, []).append(number)
            self.rooms |= 1 << left
        return number, self.capacity - room


def pack_sizes(sizes: np.ndarray, bins: OpenBins) -> tuple[np.ndarray, np.ndarray]:
    """Place items, largest first."""
    number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        number[i], offset[i] = bins.place(int(sizes[i]))
    return number, offset


def _first_bin(round_no: int) -> int:
    return (round_no << 56) + (TaskContext.get().partitionId() << 32)


def tokenised(docs: DataFrame, id_col: str, text_col: str, path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of all documents, each in a sequence of its own task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = text_encoder(path), OpenBins(capacity, _first_bin(0))
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for key, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            columns = list(zip(*rows))
            number, offset = pack_sizes(np.array(columns[3]), bins)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(number), pa.array(offset)], ["id", "piece", "start", "length", "ids_crc32", "ids", "bin", "offset"]
            )

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(pack, PIECES)


def merge_round(bins: DataFrame, capacity: int, round_no: int, tasks: int) -> DataFrame:
    """Pack sequences (bin, size) as items; returns bin, merged and the place of the old sequence in the merged one."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bins = OpenBins(capacity, _first_bin(round_no))
        for batch in batches:
            number, offset = pack_sizes(batch["size"].to_numpy(), open_bins)
            yield pa.RecordBatch.from_arrays([batch["bin"], pa.array(number), pa.array(offset)], ["bin", "merged", "shift"])

    dealt = bins.repartition(tasks, F.xxhash64("bin", F.lit(round_no)))
    return dealt.mapInArrow(pack, "bin long, merged long, shift long")


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    full: float = 0.998,
    items_per_task: int = 100_000,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, ids, sequence_id and offset.

    ``tokenizer`` is the vocabulary file. Sequences filled to the share ``full``
    are final at once; a task of the merging rounds takes about ``items_per_task``
    of the others. ``ids`` (unsigned 32-bit, little-endian) is NULL unless ``keep_ids``.
    """
    run = new_run_dir(spark, "packing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    path = tokenizer or tokenizer_file("word_bpe_49k.json", None)
    pieces = stored(tokenised(docs, id_col, text_col, path, capacity, end_id, keep_ids), "pieces")
    sizes = pieces.groupBy("bin").agg(F.sum("length").alias("size")).where(F.col("size") < int(full * capacity))
    # Where each underfull sequence of the first level is now, with its size and place there.
    places = stored(sizes.select("bin", F.col("bin").alias("merged"), F.lit(0).cast("long").alias("shift"), "size"), "level-0")
    count = places.count()
    tasks = spark.sparkContext.defaultParallelism
    for level in range(1, 100):
        tasks = max(1, tasks // 4, -(-count // items_per_task))
        now = places.groupBy(F.col("merged").alias("bin")).agg(F.sum("size").alias("size")).where(F.col("size") < int(full * capacity))
        step = stored(merge_round(now, capacity, level, tasks), f"merge-{level}")
        moved = step.withColumnsRenamed({"bin": "from", "merged": "to", "shift": "by"})
        joined = places.join(moved, places["merged"] == moved["from"], "left").select(
            "bin", F.coalesce("to", "merged").alias("merged"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"), "size"
        )
        places = stored(joined, f"level-{level}")
        before, after = step.agg(F.count("bin"), F.countDistinct("merged")).first()
        if tasks <= -(-count // items_per_task) and before - after <= before // 1000:
            break
        count = after
    places = places.select("bin", "merged", "shift")
    return pieces.join(places, "bin", "left").select(
        "id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "ids",
        F.coalesce("merged", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
