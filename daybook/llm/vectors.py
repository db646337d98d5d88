"""Helpers for vector columns and for converting them to and from matrices within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_column(df: DataFrame, col_name: str) -> Column:
    """Cast the column to `array<double>`, unless it is already `array<float>`."""
    is_float32 = df.select(col_name).dtypes[0][1] == "array<float>"
    return F.col(col_name).cast("array<float>" if is_float32 else "array<double>")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < math.inf), F.lit(False)
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and has at least one non-zero component."""
    return is_finite(vector) & F.exists(vector, lambda value: value != 0)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width).astype(np.float64)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    # Rescale first so that squaring extreme values does not overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert an array with two or more axes to nested Arrow lists, one per first-axis index."""
    nested = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        offsets = (
            np.arange(math.prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        nested = pa.ListArray.from_arrays(offsets, nested)
    return nested
