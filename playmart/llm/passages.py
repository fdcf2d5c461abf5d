"""Removal of repeated passages by a sorted array of suffixes.

Texts count as UTF-8 bytes. A byte is removed if a string of 100 bytes covers it
that also starts earlier: in a document with a smaller identifier, or further left in
the same one. Overlaps count, and strings are judged on the input.

An array of all suffixes would be many times the corpus, so the work has two steps.
Both compare suffixes in the same way (``compare``): sampled splitters divide them by their
leading tokens into buckets of bounded size, each bucket is sorted by one key after
another, and neighbours are compared, also across the boundary of two buckets.

1. Only suffixes that start at chosen places are sorted. A token is a run of 50 bytes,
   known by a hash. Every string of 100 bytes holds 51 of them, and the smallest is
   chosen, so equal strings choose the same. Neighbouring strings with one choice form a
   stretch. A stretch whose content occurred before is repeated as a whole.
2. Where suffixes agree in the leading token but not in the whole stretch, a passage may
   begin or end. There, the suffix at every byte is compared over its 100 bytes.

A missing or short text has nothing removed. Rows that share an identifier are told
apart by their place in the files, in whose hash order they count as earlier or later.
Documents without an identifier come before all others.
The input must be read from files. Only the identifier and text columns are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrow import mix, slices
from playmart.session import materialize

LENGTH = 100
TOKEN = LENGTH // 2
CHOICES = LENGTH - TOKEN + 1
# Texts are hashed in parts of at most so many bytes; places within a part take 24 bits.
PART = 1 << 20
PLACE_BITS = np.uint64(24)
SUFFIXES_PER_BUCKET = 1 << 20
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
ODD = np.uint64(0xC2B2AE3D27D4EB4F)
# A stretch is one number: 64 times its first place in the text, plus the number of strings that start in it.
STRETCH = 64
# Stands for a missing identifier while suffixes are sorted.
NO_ID = -(2**63)

SUFFIX = "token long, content long, id long, place long, stretch long"
KEYS = ["token", "content", "id", "place", "stretch"]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs of bytes made of two adjacent ones."""
    return mix(left * ODD + right)


def token_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the token at each place, from runs of doubling length."""
    run, size, found, covered = BYTES[data], 1, None, 0
    while covered < TOKEN:
        if TOKEN & size:
            n = len(data) - covered - size + 1
            found = run if found is None else joined(found[:n], run[covered : covered + n])
            covered += size
        if covered < TOKEN:
            run, size = joined(run[:-size], run[size:]), 2 * size
    return found


def smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of joined texts that end at ``ends``: first place, number of strings, token and hash of the content."""
    if len(data) < LENGTH:
        return (np.array([], np.int64),) * 2 + (np.array([], np.uint64),) * 2
    tokens = token_hashes(data)
    places = np.arange(len(tokens), dtype=np.uint64)
    # The place in the low bits lets the leftmost of equal tokens win.
    chosen = smallest((tokens >> PLACE_BITS << PLACE_BITS) | places, CHOICES)
    text = np.searchsorted(ends, np.arange(len(chosen)), side="right")
    inside = np.arange(len(chosen)) + LENGTH <= ends[text]
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])] & inside
    first = np.flatnonzero(new)
    # A stretch ends before the next one, or where the text has no more strings.
    last = np.minimum(np.r_[first[1:], len(chosen)], ends[text[first]] - LENGTH + 1) - 1
    strings = joined(tokens[: len(chosen)], tokens[TOKEN : TOKEN + len(chosen)])
    n = last - first + 1
    content = joined(joined(strings[first], strings[last]), n.astype(np.uint64))
    token = tokens[(chosen[first] & np.uint64((1 << 24) - 1)).astype(np.int64)]
    return first, n, token, content


def suffixes(texts: DataFrame) -> DataFrame:
    """The chosen suffixes of rows (id, place, text)."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """ids, places, the first byte of each text in its document, joined bytes and the ends of the texts."""
        for batch in slices(batches, "text", PART):
            full = batch.filter(pc.fill_null(pc.greater_equal(pc.binary_length(batch["text"]), LENGTH), False))
            if full.num_rows == 1:
                data = np.frombuffer(full["text"][0].as_buffer(), np.uint8)
                for start in range(0, len(data) - LENGTH + 1, PART):
                    piece = data[start : start + PART + LENGTH - 1]
                    yield full["id"], full["place"], np.array([start]), piece, np.array([len(piece)])
            elif full.num_rows:
                data = np.frombuffer(b"".join(x.as_buffer() for x in full["text"]), np.uint8)
                yield full["id"], full["place"], np.zeros(full.num_rows, np.int64), data, np.cumsum(pc.binary_length(full["text"]).to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, places, start, data, ends in parts(batches):
            first, n, token, content = stretches(data, ends)
            text = np.searchsorted(ends, first, side="right")
            at = first - np.r_[0, ends[:-1]][text] + start[text]
            rows = pa.array(text)
            columns = [pa.array(token.view(np.int64)), pa.array(content.view(np.int64)), ids.take(rows), places.take(rows), pa.array(at * STRETCH + n)]
            yield pa.RecordBatch.from_arrays(columns, KEYS)

    return texts.mapInArrow(run, SUFFIX)


def sorted_order(keys: list[np.ndarray]) -> np.ndarray:
    """Row order by several keys: by the first, then only where rows still agree by the next."""
    order = np.argsort(keys[0])
    equal = np.zeros(len(order), bool)
    equal[1:] = keys[0][order[1:]] == keys[0][order[:-1]]
    for key in keys[1:]:
        # Rows in a run of equals: those equal to the row before or after them.
        open_ = np.flatnonzero(equal | np.r_[equal[1:], False])
        if not len(open_):
            break
        run = np.cumsum(~equal[open_])
        rows = order[open_]
        order[open_] = rows[np.lexsort((key[rows], run))]
        values = key[order]
        equal[1:] &= values[1:] == values[:-1]
    return order


def compare(found: DataFrame, buckets: int, name: str) -> DataFrame:
    """Sort suffixes and compare neighbours; the stored answer has id, place, stretch and ``is``.

    ``again`` marks a suffix whose content occurred before. ``shared`` marks the first of its content where
    others have its leading token. A bucket's first and last rows are ``first`` and ``last``, with their keys;
    the suffixes of its outer tokens count as shared, since the next bucket may have more of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([(x, pa.int64()) for x in KEYS]))
        if not table.num_rows:
            return
        keys = [table[x].to_numpy() for x in KEYS]
        order = sorted_order(keys)
        token, content = keys[0][order], keys[1][order]
        same_token = token[1:] == token[:-1]
        again = np.r_[False, same_token & (content[1:] == content[:-1])]
        differs = np.r_[False, same_token & (content[1:] != content[:-1])]
        run_ = np.cumsum(np.r_[True, ~same_token]) - 1
        shared = np.zeros(run_[-1] + 1, bool)
        shared[run_[differs]] = True
        shared[[0, -1]] = True
        for kind, rows in (("again", again), ("shared", shared[run_] & ~again), ("first", [0]), ("last", [-1])):
            at = order[rows]
            columns = [pa.array(x[at]) for x in keys]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([kind] * len(at), pa.string()), pa.array(np.full(len(at), TaskContext.get().partitionId()))], [*KEYS, "is", "bucket"])

    return materialize(found.repartitionByRange(buckets, *KEYS).mapInArrow(run, f"{SUFFIX}, is string, bucket long"), name)


def across_boundaries(compared: DataFrame) -> DataFrame:
    """The first rows of buckets whose content ends the bucket before; the driver sees two rows for each bucket."""
    edges = compared.where("is in ('first', 'last')").orderBy("bucket", "is").collect()
    again = [x for before, x in zip(edges[1:], edges[2:]) if x["is"] == "first" and before["token"] == x["token"] and before["content"] == x["content"]]
    rows = [(x["id"], x["place"], x["stretch"]) for x in again]
    return compared.sparkSession.createDataFrame(rows, "id long, place long, stretch long")


def by_document(found: DataFrame) -> DataFrame:
    """All stretches of each document in one row; there are fewer than the document has bytes."""
    return found.groupBy("id", "place").agg(F.collect_list("stretch").alias("stretches"))


def every_suffix(rows: DataFrame) -> DataFrame:
    """The suffix at each byte of the stretches in rows (id, place, text, stretches)."""

    def suffixes_of(data: np.ndarray, stretches_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, n = stretches_ // STRETCH, stretches_ % STRETCH
        # The strings' bytes, stretch after stretch; strings that leave their stretch are skipped.
        size = n + LENGTH - 1
        begin = np.cumsum(size) - size
        tokens = token_hashes(data[np.arange(size.sum()) + np.repeat(first - begin, size)])
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(begin, n) + offset
        return tokens[at].view(np.int64), tokens[at + TOKEN].view(np.int64), (np.repeat(first, n) + offset) * STRETCH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART):
            found, sizes = [], []
            for text, held in zip(batch["text"], batch["stretches"]):
                data, held = np.frombuffer(text.as_buffer(), np.uint8), held.values.to_numpy()
                parts = [suffixes_of(data, held[at : at + 4096]) for at in range(0, len(held), 4096)]
                found += parts
                sizes.append(sum(len(x[0]) for x in parts))
            if found:
                token, rest, stretch = (pa.array(np.concatenate(x)) for x in zip(*found))
                row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                yield pa.RecordBatch.from_arrays([token, rest, batch["id"].take(row), batch["place"].take(row), stretch], KEYS)

    return rows.mapInArrow(run, SUFFIX)


def covered(stretches_: np.ndarray, size: int) -> np.ndarray:
    """Starts and ends [span, 2] of the bytes that the strings of some stretches cover."""
    first, n = stretches_ // STRETCH, stretches_ % STRETCH
    depth = np.bincount(first, minlength=size + 1) - np.bincount(first + n + LENGTH - 1, minlength=size + 1)
    inside = np.r_[0, np.cumsum(depth)[:size] > 0, 0]
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, removed (start and end of each removed run) and kept (the other bytes) of every document."""
    meta = docs.metadataColumn("_metadata")
    place = F.xxhash64(meta["file_path"], meta["row_index"])
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), place.alias("place"), docs[text_col].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # A stretch begins about every 26 bytes.
    buckets = 1 + size // (26 * SUFFIXES_PER_BUCKET)
    chosen = compare(suffixes(texts), buckets, "passages-chosen")
    again = chosen.where("is = 'again'").select("id", "place", "stretch")
    open_ = chosen.where("is = 'shared'").select("id", "place", "stretch")
    n_open = open_.agg(F.sum(F.col("stretch") % STRETCH)).first()[0] or 0
    same = ["id", "place"]
    inner = by_document(open_).withColumnsRenamed({x: f"_{x}" for x in same})
    match = (F.col("id") == F.col("_id")) & (F.col("place") == F.col("_place"))
    full = compare(every_suffix(texts.join(inner, match).select(*same, "text", "stretches")), 1 + n_open // SUFFIXES_PER_BUCKET, "passages-full")
    again = again.union(full.where("is = 'again'").select("id", "place", "stretch")).union(across_boundaries(full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["stretches"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                spans = covered(found.values.to_numpy(), len(data)).tolist() if found.is_valid else []
                ends = [0, *[x for span in spans for x in span], len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    found = by_document(again).withColumnsRenamed({x: f"_{x}" for x in same})
    rows = texts.join(found, match, "left").select(F.nullif("id", F.lit(NO_ID)).alias("id"), "text", "stretches")
    return rows.mapInArrow(run, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
