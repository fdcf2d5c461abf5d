"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors, scaled to whole numbers, are cut into equal parts. Each part position has a
codebook, improved in rounds that assign every part to its nearest entry and move
the entries to the mean of their parts.

The parts of a block of vectors are held in a metric tree, built middle-out: some
anchors are spread over the points, each takes the points nearest to it, and the
resulting balls are merged upwards, two at a time. A ball caches the sum and number of its
points. In each round it inherits the entries that can be nearest to a point of the
ball above it, and drops those that are too far from its own centre. Once a single
entry is left, that entry gets the whole ball from the cached sums; the points of the
smallest balls are compared with the entries still listed. The result equals that of comparing
every part with every entry. Ties go to the entry with the lower index.

Vectors that are missing, empty or hold a missing or non-finite entry are left
out. Of an empty table nothing is returned. Vectors whose lengths differ or don't
divide into the parts raise an error, and so do entries too large for exact sums.
With fewer vectors than entries the codebooks are smaller. Repeated rows count as
often as they occur. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.vectors import complete_vectors, scaled_entries
from playmart.session import new_run_dir

SCALE = 1024
BLOCK = 4096
# Balls with fewer points are not divided.
SMALL = 128


@dataclass
class Balls:
    """Balls over points in tree order, children before parents; the last one holds all points."""

    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    ranges: np.ndarray  # first and last + 1 of each ball's points
    children: np.ndarray  # -1 for a ball without any


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def anchors(points: np.ndarray) -> np.ndarray:
    """For each point the number of its anchor; there are about as many anchors as points by each."""
    owner, far = np.zeros(len(points), np.int64), distances(points, points[0])
    pivots = [points[0]]
    while len(pivots) < np.sqrt(len(points)) and far.max() > 0:
        # The farthest point of all becomes an anchor and takes what is nearer to it than to its anchor now.
        new = points[far.argmax()]
        apart = distances(np.array(pivots), new)
        near = np.flatnonzero(2 * far > apart[owner])
        to_new = distances(points[near], new)
        taken = to_new < far[near]
        owner[near[taken]], far[near[taken]] = len(pivots), to_new[taken]
        pivots.append(new)
    return owner


def build_balls(points: np.ndarray) -> tuple[Balls, np.ndarray]:
    """The tree over some points, and the tree order of the points."""
    nodes: list[tuple] = []
    order: list[np.ndarray] = []

    def add(sums: np.ndarray, radius: float, n: int, members: np.ndarray | None, children: tuple[int, int]) -> int:
        nodes.append((sums, radius, n, members, children))
        return len(nodes) - 1

    def build(members: np.ndarray) -> int:
        own = points[members]
        sums = own.sum(axis=0)
        radius = distances(own, sums / len(own)).max()
        if len(own) <= SMALL or radius == 0:
            return add(sums, radius, len(own), members, (-1, -1))
        owner = anchors(own)
        if owner.max() == 0:
            return add(sums, radius, len(own), members, (-1, -1))
        return merge([build(members[owner == x]) for x in np.unique(owner)])

    def merge(parts: list[int]) -> int:
        """Join balls, always the two whose common ball is smallest, until one is left."""
        sums = np.array([nodes[x][0] for x in parts])
        n, radii = np.array([nodes[x][2] for x in parts]), np.array([nodes[x][1] for x in parts])
        parts = list(parts)
        centres = sums / n[:, None]
        apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
        size = apart + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        for _ in range(len(parts) - 1):
            a, b = np.unravel_index(size.argmin(), size.shape)
            total, count = sums[a] + sums[b], n[a] + n[b]
            centre = total / count
            ends = np.sqrt(((centres[[a, b]] - centre) ** 2).sum(axis=1)) + radii[[a, b]]
            parts[a] = add(total, ends.max(), count, None, (parts[a], parts[b]))
            sums[a], n[a], radii[a], centres[a] = total, count, ends.max(), centre
            size[b], size[:, b] = np.inf, np.inf
            open_ = np.isfinite(size[a])
            size[a, open_] = size[open_, a] = distances(centres[open_], centre) + radii[open_] + radii[a]
        return parts[a] if len(parts) > 1 else parts[0]

    root = build(np.arange(len(points)))
    ranges = np.zeros((len(nodes), 2), np.int64)

    def place(node: int, first: int) -> int:
        *_, members, (left, right) = nodes[node]
        last = place(right, place(left, first)) if left >= 0 else first + len(members)
        if left < 0:
            order.append(members)
        ranges[node] = first, last
        return last

    place(root, 0)
    n = np.array([x[2] for x in nodes])
    sums = np.array([x[0] for x in nodes])
    children = np.array([x[4] for x in nodes])
    return Balls(sums / n[:, None], np.array([x[1] for x in nodes]), sums, ranges, children), np.concatenate(order)


def assign(balls: Balls, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (in tree order), and the sum and number of each entry's points."""
    owner = np.zeros(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    lengths = (entries**2).sum(axis=1)
    single = []
    waiting = [(len(balls.radii) - 1, np.arange(len(entries)))]
    while waiting:
        ball, listed = waiting.pop()
        first, last = balls.ranges[ball]
        apart = distances(entries[listed], balls.centres[ball])
        # A farther entry is nearest to no point of the ball; the factor covers rounding.
        listed = listed[apart <= (apart.min() + 2 * balls.radii[ball]) * (1 + 1e-9) + 1e-6]
        if len(listed) == 1:
            owner[first:last] = listed[0]
            sums[listed[0]] += balls.sums[ball]
            counts[listed[0]] += last - first
        elif balls.children[ball][0] >= 0:
            waiting += [(x, listed) for x in balls.children[ball]]
        else:
            near = lengths[listed] - 2 * points[first:last] @ entries[listed].T
            owner[first:last] = listed[near.argmin(axis=1)]
            single.append(np.arange(first, last))
    if single:
        rows = np.concatenate(single)
        counts += np.bincount(owner[rows], minlength=len(entries))
        for i in range(entries.shape[1]):
            sums[:, i] += np.bincount(owner[rows], points[rows, i], len(entries))
    return owner, sums, counts


FIELDS = ["order", "points", "centres", "radii", "sums", "ranges", "children"]
TREE = f"struct<{', '.join(f'{x}: binary' for x in FIELDS)}>"


def pack_tree(points: np.ndarray) -> dict[str, bytes]:
    balls, order = build_balls(points)
    return {"order": order.tobytes(), "points": points[order].tobytes()} | {name: x.tobytes() for name, x in vars(balls).items()}


def unpack_tree(tree: dict[str, bytes], width: int) -> tuple[Balls, np.ndarray, np.ndarray]:
    def array(name: str, kind: type, *shape: int) -> np.ndarray:
        return np.frombuffer(tree[name], kind).reshape(*shape)

    balls = Balls(array("centres", float, -1, width), array("radii", float, -1), array("sums", float, -1, width), array("ranges", np.int64, -1, 2), array("children", np.int64, -1, 2))
    return balls, array("order", np.int64, -1), array("points", float, -1, width)


def cut(vectors: pa.Array, parts: int) -> np.ndarray:
    """The scaled parts [part, row, position], as floating-point numbers that hold whole ones exactly."""
    x = scaled_entries(vectors, SCALE)
    if x.shape[1] % parts:
        raise ValueError(f"vectors of length {x.shape[1]} have no {parts} equal parts")
    if x.size and 4 * x.shape[1] * float(np.abs(x).max()) ** 2 >= 2.0**53:
        raise ValueError("an entry is too large for exact sums of squares")
    return x.astype(np.float64).reshape(len(x), parts, -1).transpose(1, 0, 2)


def first_entries(rows: DataFrame, entries: int, parts: int) -> np.ndarray:
    """The parts of the vectors with the smallest identifiers, [part, entry, position]."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    return cut(pa.array([x["vector"] for x in first], pa.list_(pa.float64())), parts) if first else np.empty((parts, 0, 0))


@dataclass(frozen=True)
class Codes:
    """``rows`` has id, label, code (one index for each part) and error; ``codebooks`` is [part, entry, position]."""

    rows: DataFrame
    codebooks: np.ndarray


def compress(
    spark: SparkSession,
    embeddings: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> Codes | None:
    """Learn the codebooks from all complete vectors and encode them; None if there are none."""
    rows = embeddings.select(
        embeddings[id_col].cast("long").alias("id"), embeddings[label_col].alias("label"), embeddings[vector_col].cast("array<double>").alias("vector")
    )
    rows = complete_vectors(rows, "vector")
    start = first_entries(rows, entries, parts)
    if not start.size:
        return None
    width, label = start.shape[2], rows.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                block = batch.slice(first, BLOCK)
                trees = [pack_tree(np.ascontiguousarray(x)) for x in cut(block["vector"], parts)]
                one = np.array([0, block.num_rows], np.int32)
                held = [pa.ListArray.from_arrays(one, pa.concat_arrays([block[x]])) for x in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*held, pa.array([trees], pa.list_(pa.struct([(x, pa.binary()) for x in FIELDS])))], ["ids", "labels", "trees"])

    folder = new_run_dir(spark, "vector-codes")
    rows.mapInArrow(build, f"ids array<long>, labels array<{label}>, trees array<{TREE}>").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    books = start
    for _ in range(rounds):
        books = moved(blocks.select("trees"), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels = batch["ids"][at].values, batch["labels"][at].values
                code, error = np.zeros((len(ids), parts), np.int32), np.zeros(len(ids))
                for part, tree in enumerate(batch["trees"][at].as_py()):
                    balls, order, points = unpack_tree(tree, width)
                    owner = assign(balls, points, books[part])[0]
                    code[order, part] = owner
                    error[order] += ((points - books[part][owner]) ** 2).sum(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, code.size + 1, parts, dtype=np.int32), pa.array(code.ravel()))
                yield pa.RecordBatch.from_arrays([ids, labels, lists, pa.array(error.astype(np.int64))], ["id", "label", "code", "error"])

    return Codes(blocks.mapInArrow(encode, f"id long, label {label}, code array<int>, error long"), books.astype(np.int64))


def moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(trees.as_py()):
                    balls, _, points = unpack_tree(tree, width)
                    _, s, n = assign(balls, points, books[part])
                    sums[part] += s.astype(np.int64)
                    counts[part] += n
        part, entry = np.nonzero(counts)
        flat = sums[part, entry]
        lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, width, dtype=np.int32), pa.array(flat.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "n", "sums"])

    found = blocks.mapInArrow(run, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
    books = books.copy()
    # One row for each entry: their number is fixed.
    for x in found.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect():
        books[x["part"], x["entry"]] = [s // x["n"] for s in x["sums"]]
    return books
