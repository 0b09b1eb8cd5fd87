"""Fixed-size bit filters that tell tasks which hashes may matter elsewhere."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECES = 6  # two to this power


class BitFilter:
    """Says of a 64-bit hash whether it may be in a set; "no" is always true.

    The size is fixed.  A larger set only leads to more wrong "yes".
    """

    def __init__(self, bits: int, data: np.ndarray):
        self.shift = np.uint64(64 - bits)
        self.data = data

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bit_filter(hashes: DataFrame, bits: int = 26) -> BitFilter:
    """Build a filter of 2 ** ``bits`` bits from a column of hashes; only the finished bits reach the driver."""
    size = 1 << (bits - _PIECES)

    def fill(key, table):
        own = np.zeros(size, bool)
        own[(table["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)) & np.uint64(size - 1)] = True
        return pa.table({"piece": [key[0].as_py()], "data": [np.packbits(own, bitorder="little").tobytes()]})

    column = hashes.select(F.col(hashes.columns[0]).alias("hash"))
    pieces = column.withColumn("piece", F.shiftrightunsigned("hash", 64 - _PIECES))
    data = np.zeros((1 << _PIECES, size >> 3), np.uint8)
    for row in pieces.groupBy("piece").applyInArrow(fill, "piece long, data binary").collect():
        data[row.piece] = np.frombuffer(row.data, np.uint8)
    return BitFilter(bits, data.ravel())
