"""Packs token ids into fixed-size windows with best-fit decreasing.

Windows hold whole documents; only a document longer than a window is cut, and
nothing of it is lost.  The result is what a trainer reads: an id matrix, the
cumulative lengths of the segments in each row, and positions that start again
at 0 with every segment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.text import release_memory
from logsift.llm.tokens import encoded

WINDOWS_SCHEMA = (
    "sequence_id long, input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, "
    "doc_ids array<long>, starts array<long>"
)

SHARD_BYTES = 4 << 20


class CapacityTree:
    """Open windows by free capacity, with a search for the tightest one that fits.

    Leaf ``c`` counts the windows with exactly ``c`` free places, every inner node
    those below it.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, number: int) -> None:
        self.open[capacity].append(number)
        self._change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of ``length`` or more; its capacity and number."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); a document without ids is in none."""
    windows: list[list[tuple[int, int, int]]] = []
    rests = []
    for doc, length in enumerate(lengths):
        full = length // window * window
        windows += [[(doc, start, window)] for start in range(0, full, window)]
        if length > full:
            rests.append((length - full, doc, full))
    tree = CapacityTree(window)
    for length, doc, start in sorted(rests, key=lambda x: (-x[0], x[1])):
        capacity, number = tree.take(length) or (window, len(windows))
        if number == len(windows):
            windows.append([])
        windows[number].append((doc, start, length))
        if capacity > length:
            tree.add(capacity - length, number)
    return windows


def pack_windows(docs: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """One row per window of ``window`` ids.

    Segment ``k`` of a row is ``input_ids[cu_seqlens[k]:cu_seqlens[k + 1]]``; it
    holds the ids of document ``doc_ids[k]`` from its ``starts[k]``-th on.  Places
    behind the last segment have ``pad_id`` and position 0.  Each document ends
    with ``end_id``, so a null or empty text is a segment of one id.  An empty
    table gives no rows; copies and rows with equal or null ids stay apart.
    """

    def pack(key, table):
        release_memory()
        table = table.sort_by("doc_id")
        ids = [np.frombuffer(x.as_buffer(), "<i4") for x in table["ids"]]
        doc_ids = table["doc_id"].to_pylist()
        windows = best_fit([len(x) for x in ids], window)
        matrix = np.full((len(windows), window), pad_id, np.int32)
        positions = np.zeros_like(matrix)
        count = np.arange(window, dtype=np.int32)
        ends = []
        for row, segments in enumerate(windows):
            at = 0
            ends.append([0])
            for doc, start, length in segments:
                matrix[row, at : at + length] = ids[doc][start : start + length]
                positions[row, at : at + length] = count[:length]
                at += length
                ends[-1].append(at)
        bounds = pa.array(np.arange(len(windows) + 1, dtype=np.int32) * window)
        return pa.table(
            {
                "sequence_id": np.arange(len(windows)) + (key[0].as_py() << 32),
                "input_ids": pa.ListArray.from_arrays(bounds, pa.array(matrix.ravel())),
                "position_ids": pa.ListArray.from_arrays(bounds, pa.array(positions.ravel())),
                "cu_seqlens": pa.array(ends, pa.list_(pa.int32())),
                "doc_ids": pa.array([[doc_ids[d] for d, _, _ in w] for w in windows], pa.list_(pa.int64())),
                "starts": pa.array([[a for _, a, _ in w] for w in windows], pa.list_(pa.int64())),
            }
        )

    return encoded(docs, rank_file, SHARD_BYTES, end_id).groupBy("shard").applyInArrow(pack, WINDOWS_SCHEMA)
