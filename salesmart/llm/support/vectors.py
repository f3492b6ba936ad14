"""Helpers for validating vector columns and converting them to matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from salesmart.llm.support.ragged import from_list_array

# Number of vector components converted to a matrix per batch.
VECTOR_BATCH_SIZE = 1 << 17


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, avoiding overflow and underflow. Zero rows are unchanged."""
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponent)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
