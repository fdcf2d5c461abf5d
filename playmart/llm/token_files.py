"""Token ids in binary files from which single documents can be read.

A file is a row of independent Zstandard frames, one for each document, in
ascending order of the identifier. Two skippable frames follow, which every
Zstandard reader passes over: the identifiers, and a seek table with the sizes
of each frame and the checksum of its content. The table ends the file with its
length, so a reader finds it from the end and then decompresses only the
documents it wants. Ids are unsigned 32-bit little-endian integers, and an end
id closes each document.

Missing and empty texts are the end id alone. Documents without an identifier
come first. Rows that share an identifier are documents of their own.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.arrow import slices, tokenizer_file
from playmart.llm.encoding import text_encoder
from playmart.llm.storage import new_file, open_file

# Magic numbers of the Zstandard seekable format: skippable frames and the end of the seek table.
SKIPPABLE_IDS, SKIPPABLE_TABLE, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
NO_ID = -(2**63)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to a stream; ``close`` adds the tables."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.zstd = stream, zstandard.ZstdCompressor(level=level)
        self.keys: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, key: int | None, ids: bytes) -> None:
        frame = self.zstd.compress(ids)
        self.stream.write(frame)
        self.keys.append(NO_ID if key is None else key)
        self.entries.append((len(frame), len(ids), checksum(ids)))

    def close(self) -> None:
        keys = self.zstd.compress(np.array(self.keys, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.keys), 1 << 7, TABLE_END)
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(keys)) + keys)
        self.stream.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
        self.stream.close()


class TokenFileReader:
    """Reads the tables of a file, then any of its documents."""

    def __init__(self, file):
        self.file, self.zstd = file, zstandard.ZstdDecompressor()
        end = file.size()
        n, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != TABLE_END:
            raise ValueError("no seek table at the end of the file")
        at = end - 9 - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(at, n * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        keys = self._read(int(self.starts[-1]) + 8, at - 8 - int(self.starts[-1]) - 8)
        self.keys = np.frombuffer(self.zstd.decompress(keys), "<i8") if n else np.array([], "<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, first: int, last: int) -> Iterator[bytes]:
        """The ids of documents first to last (not included), read in one go and checked."""
        block = self._read(int(self.starts[first]), int(self.starts[last] - self.starts[first]))
        for i in range(first, last):
            at = int(self.starts[i] - self.starts[first])
            ids = self.zstd.decompress(block[at : at + int(self.entries["packed"][i])])
            if checksum(ids) != self.entries["checksum"][i]:
                raise ValueError(f"document {i} of the file is damaged")
            yield ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Encode all documents into files below ``folder``; returns their index: part, file, documents, tokens and start.

    ``start`` counts the ids in all files before. The index is stored in ``folder`` too.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json", None)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
        part, writer, tokens = TaskContext.get().partitionId(), None, 0
        for batch in slices(batches, "text"):
            if writer is None:
                name, stream = new_file(f"{folder}/data", f"part-{part:06d}")
                writer = TokenFileWriter(stream)
            for key, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                writer.add(key, ids + end)
                tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            row = {"part": [part], "file": [name], "documents": [len(writer.keys)], "tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    index = rows.mapInArrow(write, "part long, file string, documents long, tokens long")
    index.write.parquet(f"{folder}/files")
    return token_file_index(docs.sparkSession, folder)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` in order, with the number of ids before each; one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(index: DataFrame, documents_per_read: int = 256) -> DataFrame:
    """Read the files of an index: id, start (ids of all documents before), n_tokens, ids_crc32 and ids per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    reader, start = TokenFileReader(file), row["start"]
                    for first in range(0, len(reader.keys), documents_per_read):
                        last = min(first + documents_per_read, len(reader.keys))
                        ids = list(reader.ids(first, last))
                        n = np.array([len(x) // 4 for x in ids])
                        keys = reader.keys[first:last]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "id": pa.array(keys, mask=keys == NO_ID),
                                "start": pa.array(start + np.cumsum(n) - n),
                                "n_tokens": pa.array(n),
                                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                                "ids": pa.array(ids, pa.binary()),
                            }
                        )
                        start += int(n.sum())

    # One file to a task, as far as the hash allows.
    files = index.repartition(max(1, index.count()), "part")
    return files.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long, ids binary")
