"""Dense generated ids (0, 1, 2, ...) in a fixed row order, without a global sort.

Rows are grouped by a fine ``bucket`` (for example the second of the event)
that is monotone in the leading order column, and the buckets into coarse
``block``s (for example the day). Counts per bucket give each bucket's
offset: a running sum over the few blocks (one small table) plus a running
sum of bucket counts inside each block (one task per block). A row's id is
its bucket offset plus its ``row_number`` inside the bucket. No step holds
more than one block of counts or one bucket of rows, every step is a
deterministic function of the rows, and the ids equal the global
``row_number() - 1`` in the order (bucket, *order_by)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_identity(
    df: DataFrame,
    name: str,
    order_by: list[Column],
    bucket: Column,
    block: Column,
    seed: Column | int = 0,
    width: str | None = None,
) -> DataFrame:
    """Add ``name`` = seed + rank of the row in (bucket, *order_by).

    A row takes as many ids as its column ``width`` says, one by default, and gets the first.

    ``bucket`` must be monotone with the order and ``block`` monotone with
    ``bucket``, both never NULL; ``order_by`` must break every tie for the ids
    to be stable.
    """
    keyed = df.withColumn("_id_bucket", bucket).withColumn("_id_block", block)
    taken = F.count(F.lit(1)) if width is None else F.sum(width)
    counts = keyed.groupBy("_id_block", "_id_bucket").agg(taken.alias("_id_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_id_block").agg(F.sum("_id_n").alias("_id_bn"))
    block_off = blocks.select(
        "_id_block",
        F.coalesce(F.sum("_id_bn").over(before.orderBy(F.col("_id_block").asc_nulls_first())), F.lit(0)).alias("_id_boff"),
    )
    bucket_off = counts.select(
        "_id_block",
        "_id_bucket",
        F.coalesce(
            F.sum("_id_n").over(before.partitionBy("_id_block").orderBy(F.col("_id_bucket").asc_nulls_first())),
            F.lit(0),
        ).alias("_id_off"),
    )
    # One row per block (a day): adaptive execution broadcasts it from its measured size.
    offsets = bucket_off.join(block_off, "_id_block").select(
        "_id_bucket", (F.col("_id_boff") + F.col("_id_off")).alias("_id_base")
    )
    # Offsets are the build side of a hash join on the bucket; the rows keep the
    # bucket partitioning the window below needs, and are never broadcast.
    offsets = offsets.hint("shuffle_hash")
    joined = keyed.join(offsets, "_id_bucket")
    w = Window.partitionBy("_id_bucket").orderBy(*order_by)
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    earlier = F.row_number().over(w) - F.lit(1)
    if width is not None:
        earlier = F.coalesce(F.sum(width).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ids = (seed_col + F.col("_id_base") + earlier).cast("long")
    return joined.withColumn(name, ids).drop("_id_bucket", "_id_block", "_id_base")


def next_id(stored: DataFrame | None, name: str) -> Column:
    """Seed for an append: the largest stored id plus one (0 for an empty table)."""
    if stored is None:
        return F.lit(0).cast("long")
    top = stored.agg(F.max(name).alias("m")).first()["m"]
    return F.lit(0 if top is None else int(top) + 1).cast("long")
