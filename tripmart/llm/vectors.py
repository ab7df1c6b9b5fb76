"""Validate and normalize embedding vectors for cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_normalizable(vector_col: str) -> Column:
    """Return false for vectors that are null, empty or zero, or contain a null, NaN or infinity."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return an L2-normalized row for each of one or more equal-length, normalizable vectors."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
