"""Vectorised conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    *columns: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack list columns horizontally into a matrix with one row per input row."""
    parts = [pc.list_flatten(column).to_numpy() for column in columns]
    n_rows = len(columns[0])
    return np.hstack(
        [part.reshape(n_rows, len(part) // max(n_rows, 1)) for part in parts],
        dtype=dtype,
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
