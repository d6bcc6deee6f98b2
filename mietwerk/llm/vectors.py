"""Checks and conversions of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """Rows that have a direction, and their number of components.

    Leaves out vectors that are null, empty or zero, hold null or non-finite
    components, or have another length than most.  0 components: no such row.
    """
    v = F.col(column)
    good = vectors.where(v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
                         & F.exists(v, lambda x: x != 0))
    size = good.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (good.where(F.size(v) == size[0]), size[0]) if size else (good, 0)


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of an Arrow list column, one in each row, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``x`` with the same row of ``y``; equal pairs give equal results anywhere."""
    return np.einsum("ij,ij->i", unit(x), unit(y))
