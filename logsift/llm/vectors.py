"""Columns of vectors as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def longest(vectors: DataFrame, column: str = "embedding") -> int:
    """The length of the longest vector, 0 without any."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def finite_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column that hold finite numbers only, and these numbers in double precision.

    Shorter vectors are filled up with zeros to ``size`` numbers.
    """
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.take(pa.array(rows))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(rows), size))
    matrix[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    good = np.isfinite(matrix).all(axis=1)
    return rows[good], matrix[good]
