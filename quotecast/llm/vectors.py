"""Reading vector columns: which vectors are usable, and batches as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, broken), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)[: len(rows) + 1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
