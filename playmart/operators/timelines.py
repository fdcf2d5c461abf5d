"""Per-listener timelines without per-listener hot partitions.

Ordering a listener's plays to compare each with the previous one needs a
window per listener, which puts one heavy listener's whole history in one
task. Here the window runs per (listener, minute) chunk instead, and the
value carried across chunk edges comes from a small per-chunk summary
(first and last value of each chunk, found by map-side aggregation) ordered
per listener. The result equals a per-listener ``lag`` over the full order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MS = 60_000


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _join_null_safe(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-chunk summaries back to rows; NULL keys are values of their own."""
    s = summary.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.col("_chunk").alias("_s_chunk"),
        *[c for c in summary.columns if c not in keys and c != "_chunk"],
    )
    return rows.join(s, _cond(rows, keys)).drop(*[f"_s_{k}" for k in keys], "_s_chunk")


def _cond(rows: DataFrame, keys: list[str]):
    cond = rows["_chunk"].eqNullSafe(F.col("_s_chunk"))
    for k in keys:
        cond = cond & rows[k].eqNullSafe(F.col(f"_s_{k}"))
    return cond


def previous_value(df: DataFrame, key, order: list[str], value: str, chunk: Column | None = None) -> DataFrame:
    """Add ``prev_<value>``: ``value`` on the previous row of the same ``key`` in ``order``.

    ``order`` must start with an epoch-millisecond column (used for chunks) and
    break all ties. Rows of different keys never mix.
    """
    keys = _keys(key)
    chunk = chunk if chunk is not None else F.floor(F.col(order[0]) / CHUNK_MS)
    rows = df.withColumn("_chunk", chunk)
    okey = F.struct(*[F.col(c) for c in order])
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumn("_prev_in", F.lag(value).over(w_in)).withColumn("_rn", F.row_number().over(w_in))
    summary = rows.groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), okey).alias("_last"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_prev_chunk_last", F.lag("_last").over(w_chunks)).drop("_last")
    joined = _join_null_safe(rows, summary, keys)
    prev = F.when(F.col("_rn") == 1, F.col("_prev_chunk_last")).otherwise(F.col("_prev_in"))
    return joined.withColumn(f"prev_{value}", prev).drop("_chunk", "_prev_in", "_rn", "_prev_chunk_last")


def next_value(df: DataFrame, key, order: list[str], value: str) -> DataFrame:
    """Add ``next_<value>``, the mirror of :func:`previous_value`."""
    keys = _keys(key)
    chunk = F.floor(F.col(order[0]) / CHUNK_MS)
    rows = df.withColumn("_chunk", chunk)
    okey = F.struct(*[F.col(c) for c in order])
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(value).over(w_in)).withColumn(
        "_rn_desc", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).desc() for c in order]))
    )
    summary = rows.groupBy(*keys, "_chunk").agg(F.min_by(F.col(value), okey).alias("_first"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_next_chunk_first", F.lead("_first").over(w_chunks)).drop("_first")
    joined = _join_null_safe(rows, summary, keys)
    nxt = F.when(F.col("_rn_desc") == 1, F.col("_next_chunk_first")).otherwise(F.col("_next_in"))
    return joined.withColumn(f"next_{value}", nxt).drop("_chunk", "_next_in", "_rn_desc", "_next_chunk_first")
