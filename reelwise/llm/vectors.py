"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Check that the vector is non-null and all its components are finite. The result is never null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, scaling them first so that squaring cannot overflow."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
