"""Compresses vectors to a few bytes: each part of a vector becomes the index of a typical part.

The typical parts of a position, its codebook, are learnt from all vectors in rounds
of assigning and averaging, in integers, so that any order of rows and any number of
tasks gives the same codes.  The nearest entry is looked up in a tree over the
codebook that keeps how far the entries below each split point are from all others.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.vectors import finite_rows, longest

SCALE = 4096
_SLACK = 1e-9  # far above the rounding of a distance, relative to it


class EntryTree:
    """Finds the nearest of some integer points, of equally near ones the first.

    A node has a few split points; every other point hangs below its nearest one.
    For each pair of a split point and a subtree the node keeps the least and the
    greatest distance between them.  By the triangle inequality, a query's distance
    to a split point then rules out subtrees that hold nothing as near as the best
    point so far.  Ranges are widened by more than any rounding, and points are
    compared by their exact squared distances.
    """

    def __init__(self, points: np.ndarray, own: np.ndarray | None = None, splits: int = 4):
        own = np.arange(len(points)) if own is None else own
        chosen = [0]
        apart = _squares(points[own], points[own])
        while len(chosen) < min(splits, len(own)):
            chosen.append(int(apart[chosen].min(axis=0).argmax()))
            if chosen[-1] in chosen[:-1]:  # only copies are left
                chosen[-1] = next(i for i in range(len(own)) if i not in chosen)
        self.splits, self.points = own[chosen], points[own[chosen]]
        below = np.setdiff1d(np.arange(len(own)), chosen)
        nearest = apart[chosen][:, below].argmin(axis=0)
        self.children = []
        for k in np.unique(nearest):
            rows = below[nearest == k]
            ranges = np.sqrt(apart[chosen][:, rows].astype(float))
            low, high = ranges.min(axis=1) * (1 - _SLACK), ranges.max(axis=1) * (1 + _SLACK)
            self.children.append((low, high, EntryTree(points, own[rows], splits)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the index of its nearest point and their squared distance."""
        index = np.full(len(queries), np.iinfo(np.int64).max)
        square = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), index, square)
        return index, square

    def _search(self, queries, rows, index, square):
        found = _squares(queries[rows], self.points)
        for k, i in enumerate(self.splits.tolist()):
            better = (found[:, k] < square[rows]) | ((found[:, k] == square[rows]) & (i < index[rows]))
            index[rows[better]], square[rows[better]] = i, found[better, k]
        away = np.sqrt(found.astype(float))
        for low, high, child in self.children:
            reach = np.sqrt(square[rows].astype(float))[:, None]
            slack = _SLACK * (away + reach)
            open_rows = ((away - reach <= high + slack) & (away + reach >= low - slack)).all(axis=1)
            if open_rows.any():
                child._search(queries, rows[open_rows], index, square)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two integer matrices."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def _integer_parts(column: pa.Array, size: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a vector column, and these cut into parts of whole numbers."""
    rows, matrix = finite_rows(column, size)
    # Beyond this limit a sum of squared differences might not fit 64 bits.
    fits = (np.abs(matrix) < (2**61 / max(size, 1)) ** 0.5 / SCALE).all(axis=1)
    rows = rows[fits]
    return rows, np.floor(matrix[fits] * SCALE).astype(np.int64).reshape(len(rows), parts, size // parts)


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Learn the codebooks of all part positions: whole numbers by part, entry and position within the part.

    They start as the parts of the vectors with the least ``vec_id`` (nulls last,
    then by the numbers); with fewer vectors than ``entries`` they are shorter.
    Each round replaces every entry by the mean, rounded down, of the parts nearest
    to it; an entry that is nearest to none stays.
    """
    size = -(-longest(vectors) // parts) * parts
    rows = vectors.select("vec_id", "embedding")

    def usable(batches):
        for batch in batches:
            own, cut = _integer_parts(batch.column(1), size, parts)
            flat = pa.array(cut.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * size), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), lists], ["vec_id", "numbers"])

    kept = rows.mapInArrow(usable, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, numbers array<long>")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).collect()
    books = np.array([x.numbers for x in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = _averaged(rows, books, size)
    return books


def _averaged(rows: DataFrame, books: np.ndarray, size: int) -> np.ndarray:
    parts, entries, width = books.shape

    def add(batches):
        trees = [EntryTree(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            _, cut = _integer_parts(batch.column(0), size, parts)
            for k, tree in enumerate(trees):
                index, _ = tree.nearest(cut[:, k])
                np.add.at(sums[k], index, cut[:, k])
                counts[k] += np.bincount(index, minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel() > 0, width))
        columns = [used, sums.ravel()[used], np.repeat(counts.ravel(), width)[used]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "total", "n"])

    added = rows.select("embedding").mapInArrow(add, "slot long, total long, n long")
    new = books.ravel().copy()
    for slot, total, n in added.groupBy("slot").agg(F.sum("total"), F.sum("n")).collect():
        new[slot] = total // n
    return new.reshape(books.shape)


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Each vector's ``code``, two hex digits for each part, and its ``error``, the squared distance to what the code stands for.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Left out are vectors that
    are null, hold null or non-finite numbers, or numbers so large that squares
    overflow (above some 46,000 for 64 numbers).  Shorter vectors count as filled up
    with zeros.  ``label_error`` is the error of all vectors with an equal label, null
    labels together, and ``codebooks_sha256`` names the codebooks.
    """
    parts, _, width = books.shape
    kind = vectors.schema["vec_id"].dataType.simpleString(), vectors.schema["label"].dataType.simpleString()

    def encode(batches):
        trees = [EntryTree(book) for book in books if len(book)]
        for batch in batches:
            own, cut = _integer_parts(batch.column(1), parts * width, parts)
            found = [tree.nearest(cut[:, k]) for k, tree in enumerate(trees)]
            if not found:
                continue
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            columns = [
                batch.column(0).take(pa.array(own)),
                batch.column(2).take(pa.array(own)),
                pa.array([x.tobytes().hex() for x in codes], pa.string()),
                pa.array(sum(square for _, square in found)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    codes = vectors.select("vec_id", "embedding", "label").mapInArrow(
        encode, f"vec_id {kind[0]}, label {kind[1]}, code string, error long"
    )
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")
    )
