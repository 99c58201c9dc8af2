"""Embedding column validation, and conversion between Arrow arrays and NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Embedding dimension of every vector in the chunk table.
DIMENSIONS = 384

_SLICE_ROWS = 512


def has_finite_values(vector_col: str = "embedding") -> Column:
    """Return true if the vector contains no null, NaN or infinite values.

    `array_contains` returns null when there is no match and the array contains nulls. Unlike `forall`,
    these functions support codegen.
    """
    return expr(
        f"array_contains({vector_col}, float('NaN')) <=> false"
        f" AND array_min({vector_col}) > float('-inf') AND array_max({vector_col}) < float('inf')"
    )


def is_valid_vector(
    vector_col: str = "embedding", dimensions: int = DIMENSIONS
) -> Column:
    """Return true if the vector is nonzero, has the expected dimensions and contains only finite values."""
    has_expected_size = expr(f"array_size({vector_col}) <=> {dimensions}")
    return (
        has_expected_size
        & has_finite_values(vector_col)
        & expr(f"array_max({vector_col}) > 0 OR array_min({vector_col}) < 0")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector. Requires at least one vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors with `to_matrix` and L2-normalize each row."""
    matrix = to_matrix(vectors)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array with the same element type."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def apply_in_slices(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply a row-wise function in slices to keep intermediate matrices small regardless of batch size."""
    offsets = range(0, max(len(values), 1), _SLICE_ROWS)
    return pa.concat_arrays(
        [func(values.slice(offset, _SLICE_ROWS)) for offset in offsets]
    )


def parent_row_indices(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened list array."""
    return np.repeat(
        np.arange(len(list_array)),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )
