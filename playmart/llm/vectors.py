"""Helpers for operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return rows.where((F.size(column) > 0) & finite)


def scaled_entries(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * entry) of complete vectors as whole numbers [row, dimension].

    Vectors of different lengths, or entries beyond the range of long integers, raise.
    """
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("the vectors differ in length")
    entries = np.floor(entries * scale)
    if len(entries) and np.abs(entries).max() >= 2.0**62:
        raise ValueError("an entry is too large for whole numbers of 64 bits")
    return entries.astype(np.int64).reshape(len(lengths), lengths[0] if len(lengths) else 0)
