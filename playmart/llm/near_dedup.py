"""Near-duplicate detection with b-bit MinHash signatures.

A document's set holds its distinct shingles of five words. A signature has 256
minima. Half of them are cut into bands; documents that agree in a band are
candidates. Of every minimum only four bits are kept and packed. The share of equal groups of bits,
corrected for chance agreement, estimates a pair's similarity and drops hopeless
candidates before the full sets of the others are compared.

Documents with equal sets are one node. Within a band's bucket every node is
compared with two hubs first: one drawn anew in each band, and the one that
shares buckets with the most nodes, which is the text that many others were
copied from. That links large groups without forming their pairs. Afterwards only nodes that share a bucket but
not yet a component are compared pair by pair, in blocks, so no link between components is
lost. For these nodes a longer sketch, of the lowest bit of 4096 minima, tells links from
the many pairs that fall just short of one. So two documents end in one component exactly if a chain of candidate pairs at
the threshold connects them. At the threshold itself a pair is a candidate with
probability 1 - 5e-6, and above it nearly always.

Words are runs without ASCII white space, with A-Z in lower case. A document with
fewer than five words has them all as its one shingle. One without words, or
without text, has an empty set and is linked with nothing. Rows that share an
identifier count as one document in the answer. Rows without an identifier stay
by themselves. Only the identifier and text columns are used.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrow import mix, slices, words
from playmart.session import new_run_dir

WIDTH = 5
BANDS, ROWS = 32, 4
HASHES = 2 * BANDS * ROWS
BITS = 4
GROUPS = 64 // BITS
# The lowest bit of each group in a word.
ONES = sum(1 << (BITS * k) for k in range(GROUPS))
# Five standard deviations of the estimate below the threshold, for 256 groups of four bits.
ESTIMATE_MARGIN = 0.145
BLOCK = 512
# The longer sketch: one bit of each minimum, and five standard deviations of its estimate at the threshold.
SKETCH = 4096
SKETCH_MARGIN = 0.052
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and where each text's begin; one more entry ends the last."""
    found, starts = words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = found.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)
    hashes = hashes[coded.indices.to_numpy()] if len(found) else hashes
    n = np.diff(starts)
    padded = np.concatenate([hashes, np.zeros(WIDTH, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(WIDTH):
        sums = mix(sums + padded[k : k + len(hashes)] + np.uint64(k))
    sets, ends = [], [0]
    for row in range(len(texts)):
        first, last = starts[row], starts[row + 1]
        if n[row] >= WIDTH:
            part = np.unique(sums[first : last - WIDTH + 1])
        elif n[row]:
            part = np.array([n[row]], np.uint64)
            for at in range(first, last):
                part = mix(part + hashes[at : at + 1])
        else:
            part = np.array([], np.uint64)
        sets.append(part)
        ends.append(ends[-1] + len(part))
    return np.concatenate(sets) if sets else np.array([], np.uint64), np.array(ends)


def signatures(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys [text, band] and packed low bits [text, word] of the texts' sets, none of which is empty."""
    minima = np.empty((len(starts) - 1, HASHES), np.uint64)
    for k, factor in enumerate(MULTIPLIERS):
        minima[:, k] = np.minimum.reduceat(sets * factor, starts[:-1])
    minima = mix(minima)
    keys = np.zeros((len(minima), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + minima[:, row : BANDS * ROWS : ROWS])
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
    low = minima & np.uint64(2**BITS - 1)
    packed = np.zeros((len(minima), HASHES // GROUPS), np.uint64)
    for k in range(GROUPS):
        packed |= low[:, k::GROUPS] << np.uint64(BITS * k)
    return keys.view(np.int64), packed.view(np.int64)


def sketch_bits(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The lowest bits of ``SKETCH`` minima of the texts' sets, none of which is empty, packed [text, byte].

    Minima are packed a few at a time: all of them at once take 64 times the sketches' memory.
    """
    factors = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)
    packed = np.empty((len(starts) - 1, SKETCH // 8), np.uint8)
    minima = np.empty((len(packed), 64), np.uint64)
    for first in range(0, SKETCH, 64):
        for k in range(64):
            minima[:, k] = np.minimum.reduceat(sets * factors[first + k], starts[:-1])
        packed[:, first // 8 : first // 8 + 8] = np.packbits((mix(minima) & np.uint64(1)).astype(bool), axis=1)
    return packed


def sketches(texts: DataFrame) -> DataFrame:
    """The lowest bits of many minima of each text's set, for rows (node, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = sketch_bits(*shingle_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(map(bytes, bits), pa.binary())], ["node", "sketch"])

    return texts.mapInArrow(run, "node string, sketch binary")


SIGNED = "id long, place long, n_shingles long, node string, bands array<long>, bits array<long>"


def signed(docs: DataFrame) -> DataFrame:
    """Size, name of the set, band keys and packed bits of rows (id, place, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, starts = shingle_sets(batch["text"])
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            keys = bits = [None] * len(sizes)
            names: list[str | None] = [None] * len(sizes)
            if len(full):
                k, b = signatures(sets, np.concatenate([starts[:-1][full], starts[-1:]]))
                keys, bits = np.full(len(sizes), None, object), np.full(len(sizes), None, object)
                for at, row in enumerate(full):
                    keys[row], bits[row] = k[at], b[at]
                    names[row] = xxhash.xxh3_128_hexdigest(sets[starts[row] : starts[row + 1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["place"], pa.array(sizes), pa.array(names, pa.string()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "place", "n_shingles", "node", "bands", "bits"],
            )

    return docs.mapInArrow(run, SIGNED)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two arrays of packed bits: the share of equal groups, less what chance makes equal."""
    def differing(x: Column) -> Column:
        either = x
        for k in range(1, BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(either.bitwiseAND(F.lit(ONES)))

    words = HASHES * BITS // 64
    different = sum((differing(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(words)), F.lit(0))
    chance = 1 / 2**BITS
    return (1 - different / HASHES - chance) / (1 - chance)


def similar_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in one bucket but different components whose sketches allow a link.

    ``rows`` has bucket, node, component, n and sketch. A bucket is dealt out in
    blocks; a task compares two blocks at a time and returns the promising pairs only.
    """
    blocks = F.ceil(F.col("members") / BLOCK)
    counted = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"))
    dealt = rows.join(counted, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "component", "n", "sketch")
    key = ["bucket", "i", "j"]

    def compare(part: pa.Table) -> Iterator[tuple[str, str]]:
        """Promising pairs of one pair of blocks."""
        bits = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(part.num_rows, -1)
        n, block = part["n"].to_numpy(), part["block"].to_numpy()
        node, component = part["node"].to_pylist(), part["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        across = part["i"][0].as_py() != part["j"][0].as_py()
        for x in range(len(n) - 1):
            rest = slice(x + 1, None)
            may = (component[rest] != component[x]) & (100 * np.minimum(n[rest], n[x]) >= percent * np.maximum(n[rest], n[x]))
            if across:
                may &= block[rest] != block[x]
            at = np.flatnonzero(may) + x + 1
            # Of the bits of different minima, half are equal by chance.
            share = 1 - 2 * np.bitwise_count(bits[at] ^ bits[x]).sum(axis=1, dtype=np.int64) / SKETCH
            for y in at[share >= percent / 100 - SKETCH_MARGIN]:
                yield min(node[x], node[y]), max(node[x], node[y])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held is not None else pa.Table.from_batches([batch])
            if held is None or not held.num_rows:
                continue
            columns = [held[x].to_numpy() for x in key]
            edges = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
            # The last group may go on in the next batch.
            starts = [0, *edges, *([held.num_rows] if batch is None else [])]
            found = {pair for first, last in zip(starts, starts[1:]) for pair in compare(held.slice(first, last - first))}
            held = held.slice(starts[-1])
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.string()), "b": pa.array([b for _, b in found], pa.string())})

    dealt = dealt.repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(run, "a string, b string").distinct()


def linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets have the similarity; ``texts`` has one text for each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            left, left_at = shingle_sets(batch["text_a"])
            right, right_at = shingle_sets(batch["text_b"])
            keep = []
            for i in range(batch.num_rows):
                a, b = left[left_at[i] : left_at[i + 1]], right[right_at[i] : right_at[i + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a string, b string")


class Stored:
    """Tables of a run in the cluster's shared folder; each is computed once."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.n = spark, new_run_dir(spark, name), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df.write.parquet(f"{self.folder}/{self.n}")
        return self.spark.read.parquet(f"{self.folder}/{self.n}")


def components(links: DataFrame, stored: Stored) -> DataFrame:
    """(node, component) for the nodes of links (a, b); the component is its smallest node.

    In each round every node takes the smallest component among its neighbours'
    and its own, then that component's own component, so labels spread in leaps.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        new = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("old")
        )
        new = stored(new)
        # A component's name is a node, whose own component may be smaller by now.
        up = new.select(F.col("node").alias("component"), F.col("component").alias("up"))
        leapt = stored(new.join(up, "component").select("node", F.col("up").alias("component"), "old"))
        labels = leapt.select("node", "component")
        if leapt.where("component <> old").isEmpty():
            return labels


def grouped(spark: SparkSession, rows: DataFrame, percent: int = 75) -> DataFrame:
    """id, place, n_shingles, component_id and first of each of the ``rows`` (id, place, text).

    ``place`` tells different texts with one identifier apart. ``first`` is the
    smallest (id, place) of the row's component, NULL for a row that is in none.
    """
    stored = Stored(spark, "near-dedup")
    documents = stored(signed(rows))
    # Equal sets have equal signatures; copies are combined in each task before the exchange.
    nodes = stored(
        documents.where("node is not null and id is not null")
        .groupBy("node")
        .agg(F.min(F.struct("id", "place")).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    in_bands = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    hubs = in_bands.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node", "band")).alias("hub"), F.count(F.lit(1)).alias("members"))
    hubs = stored(hubs.where("members > 1"))
    members = stored(in_bands.join(hubs, "bucket").select("bucket", "node", "hub", "members"))
    shared = stored(members.groupBy("node").agg(F.sum("members").alias("shared")))
    centres = members.join(shared, "node").groupBy("bucket").agg(F.max_by("node", F.struct("shared", "node")).alias("hub"))
    centres = members.drop("hub").join(stored(centres), "bucket")

    signature = nodes.select("node", "n", "bits")
    lowest = percent / 100 - ESTIMATE_MARGIN

    def hopeful(pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes and estimated similarity allow a link."""
        a, b = (signature.select(*[F.col(x).alias(f"{x}_{side}") for x in ("node", "n", "bits")]) for side in "ab")
        found = pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
        sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        return found.where(sizes & (estimated_similarity("bits_a", "bits_b") >= lowest)).select("a", "b")

    def ordered(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    to_either = members.select("node", "hub").union(centres.select("node", "hub"))
    to_hub = stored(hopeful(to_either.where("node <> hub").select(*ordered("node", "hub")).distinct()))
    texts = rows.join(nodes.select("first.id", "first.place", "node"), ["id", "place"]).select("node", "text")

    def with_text(pairs: DataFrame) -> DataFrame:
        """One text for each node in the pairs: that of its first row, since other rows with the identifier may differ."""
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
        return stored(texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]))

    links = stored(linked(to_hub, with_text(to_hub), percent))
    labels = components(links, stored)

    # Buckets that still hold several components: compare across components only.
    labelled = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    open_buckets = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = stored(labelled.join(stored(open_buckets.select("bucket")), "bucket"))
    sketched = stored(sketches(texts.join(rest.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])))
    rest = rest.join(signature.select("node", "n"), "node").join(sketched, "node")
    across = stored(similar_in_blocks(rest, percent).join(to_hub, ["a", "b"], "left_anti"))
    if not across.isEmpty():
        more = stored(linked(across, with_text(across), percent))
        if not more.isEmpty():
            labels = components(links.union(more), stored)

    members = nodes.select("node", "first").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = stored(members.groupBy("component").agg(F.min("first").alias("smallest")))
    answer = stored(members.join(smallest, "component").select("node", F.col("smallest").alias("first")))
    found = documents.select("id", "place", "n_shingles", "node").join(answer, "node", "left")
    found = found.withColumn("first", F.when(F.col("id").isNotNull(), F.col("first")))
    return found.select("id", "place", "n_shingles", F.coalesce("first.id", "id").alias("component_id"), "first")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (its component's smallest identifier) and kept."""
    text = docs[text_col]
    found = grouped(spark, docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(text).alias("place"), text.alias("text")), percent)
    return found.select("id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, which must be read from files, with one row of each group of near duplicates, with all its columns."""
    meta = docs.metadataColumn("_metadata")
    # File and row tell rows with one identifier apart.
    place = F.xxhash64(meta["file_path"], meta["row_index"])
    found = grouped(spark, docs.select(docs[id_col].cast("long").alias("id"), place.alias("place"), docs[text_col].alias("text")))
    dropped = found.where(F.col("first") != F.struct("id", "place")).select(F.col("id").alias("_dropped"), F.col("place").alias("_place"))
    return docs.join(dropped, (docs[id_col] == dropped["_dropped"]) & (place == dropped["_place"]), "left_anti")
