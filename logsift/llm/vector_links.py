"""Links all vectors of one label whose angle is small, without comparing all of them.

On unit vectors a least cosine is a greatest distance.  Some vectors of each large
label serve as pivots, and each vector belongs to the cell of its nearest pivot.  Two
vectors in different cells have the plane halfway between the two pivots between
them, so by the triangle inequality only vectors no farther from that plane than the
greatest distance can link across it; these are copied to one of the two cells.  Then
each cell is searched on its own.  Cells too large for a task are cut into blocks,
and each pair of blocks is searched on its own.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.graph import components, join_repeated, stored
from logsift.llm.text import release_memory
from logsift.llm.vectors import finite_rows, longest

BLOCK_BYTES = 64 << 20
SAMPLE = 256  # vectors looked at to choose a label's pivots, and the most labels that get any
TILE = 1 << 22
MARGIN = 1e-9  # far above the rounding of distances


def _units(matrix: np.ndarray) -> np.ndarray:
    """The rows, none of them zero, scaled to length one."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Cells:
    """Splits the vectors of a label among pivots."""

    def __init__(self, pivots: np.ndarray, reach: float):
        self.pivots, self.reach = pivots, reach
        self.apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
        a, b = np.indices(self.apart.shape)
        # Of two cells only one gets copies from the other, so that they share no pair twice.
        self.sends = (a != b) & ((a < b) == ((a + b) % 2 == 0))

    def __call__(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell, and a mask of the cells it is copied to."""
        squares = 2 - 2 * units @ self.pivots.T
        home = squares.argmin(axis=1)
        beyond = squares - squares[np.arange(len(units)), home, None]
        return home, self.sends[home] & (beyond <= 2 * self.apart[home] * self.reach + MARGIN)


def choose_cells(sample: np.ndarray, reach: float) -> Cells | None:
    """As many pivots as possible, as long as the sampled vectors are copied once at most on average."""
    for n in (128, 64, 32, 16, 8, 4, 3, 2):
        if n <= len(sample) // 2:
            cells = Cells(sample[:n], reach)
            if cells(sample[n:])[1].sum() <= len(sample) - n:
                return cells
    return None


class VectorKeys:
    """Reads batches of (vec_id, embedding, label) and tells equal vectors of equal labels by a key."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, batch: pa.RecordBatch):
        """The rows that can link, their unit vectors, labels as text and keys."""
        rows, matrix = finite_rows(batch.column(1), self.size)
        labels = batch.column(2).cast(pa.string())
        good = matrix.any(axis=1) & labels.is_valid().to_numpy(zero_copy_only=False)[rows]
        rows, matrix = rows[good], matrix[good]
        labels = labels.take(pa.array(rows)).to_pylist()
        keys = [xxhash.xxh3_128_digest(x.tobytes() + y.encode()) for x, y in zip(matrix, labels)]
        return rows, matrix, labels, keys


def _compare(least: float, size: int, dtype: str):
    """A function that counts the links between two blocks of a cell, or within one, and joins what they connect."""

    def run(key, table):
        release_memory()
        within = key[2].as_py() == key[3].as_py()
        codes = table["key"].combine_chunks().dictionary_encode()
        which = codes.indices.to_numpy()
        _, first = np.unique(which, return_index=True)
        copies = np.bincount(which, table["copies"].to_numpy())
        units = _units(np.frombuffer(b"".join(table["vector"].take(pa.array(first)).to_pylist()), dtype).reshape(-1, size).astype(float))
        visits, later = (table[c].to_numpy()[first] for c in ("visits", "later"))
        ids = table["least_id"].combine_chunks()
        order = np.lexsort((ids.fill_null(np.iinfo(np.int64).max).to_numpy(), which))
        ids = ids.take(pa.array(order[np.searchsorted(which[order], np.arange(len(first)))]))

        n = np.where(visits, 0, copies - 1) if within else np.zeros(len(first))
        label = np.arange(len(first))
        rows = np.flatnonzero(~later)
        columns = rows if within else np.flatnonzero(later)
        step = max(1, TILE // max(1, len(columns)))
        for at in range(0, len(rows), step):
            own = rows[at : at + step]
            linked = units[own] @ units[columns].T >= least
            if within:
                linked[np.arange(len(own)), own] = False
            linked &= ~(visits[own, None] & visits[columns])
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            own, linked = own[some], linked[some]
            n[own] += linked @ copies[columns]
            if not within:
                n[columns] += copies[own] @ linked
            low = np.where(linked, label[columns], len(label)).min(axis=1)
            high = np.where(linked, label[columns], -1).max(axis=1)
            for i in np.flatnonzero((low != high) | (low != label[own])).tolist():
                found = np.unique(np.append(label[columns[linked[i]]], label[own[i]]))
                if len(found) > 1:
                    label[np.isin(label, found)] = found[0]
        some = np.flatnonzero(n)
        names = codes.dictionary
        return pa.table(
            {
                "key": names.take(pa.array(some)),
                "root": names.take(pa.array(label[some])),
                "n": n[some].astype(np.int64),
                "least_id": ids.take(pa.array(some)),
                "copies": copies[some].astype(np.int64),
            }
        )

    return run


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link rows of equal ``label`` whose ``embedding`` has a cosine of at least ``least``, and group what links connect.

    ``vectors`` has ``vec_id`` (a whole number), ``embedding`` and ``label``.  Returns
    for each row ``n_links`` (other rows linked with it), ``component_id`` (the least
    ``vec_id`` that links lead to, its own included) and ``kept`` (whether that is its
    own).  Cosines are taken in double precision; shorter vectors count as filled up
    with zeros.  Rows with a null label, and vectors that are null, zero or hold null
    or non-finite numbers link with nothing.  Equal rows link like any others; a
    component of rows without ids has none either.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    reach = float(np.sqrt(2 - 2 * least))
    size = longest(vectors)
    keys = VectorKeys(size)
    dtype = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "<f8"

    counts = vectors.where("label is not null").groupBy(F.col("label").cast("string").alias("of")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    large = counts.where(F.col("count") > max(2 * SAMPLE, total // SAMPLE))
    drawn = vectors.join(F.broadcast(large), F.col("label").cast("string") == F.col("of"))
    drawn = drawn.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < SAMPLE / F.col("count") * (1 << 30))
    samples: dict = {}
    for label, values in drawn.select("of", "embedding").distinct().orderBy(F.xxhash64("embedding", F.lit(1))).collect():
        samples.setdefault(label, []).append(values)
    cells = {}
    for label, values in samples.items():
        _, matrix = finite_rows(pa.array(values, pa.list_(pa.float64())), size)
        found = choose_cells(_units(matrix[matrix.any(axis=1)]), reach)
        if found:
            cells[label] = found
    cells = vectors.sparkSession.sparkContext.broadcast(cells)

    def place(batches):
        for batch in batches:
            rows, matrix, labels, own_keys = keys(batch)
            if not len(rows):
                continue
            ids = batch.column(0).take(pa.array(rows)).to_pylist()
            once: dict = {}
            for i, key in enumerate(own_keys):
                once.setdefault(key, []).append(i)
            first = np.array([x[0] for x in once.values()])
            copies = np.array([len(x) for x in once.values()])
            least_ids = [min((ids[i] for i in x if ids[i] is not None), default=None) for x in once.values()]
            of = np.array(labels, object)[first]
            parts = []
            for label in set(of):
                at = np.flatnonzero(of == label)
                if label in cells.value:
                    home, others = cells.value[label](_units(matrix[first[at]]))
                    row, cell = np.nonzero(others)
                    parts += [(at, home, False), (at[row], cell, True)]
                else:
                    parts.append((at, np.zeros(len(at), int), False))
            at = np.concatenate([x for x, _, _ in parts])
            packed = matrix.astype(dtype)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(of[at], pa.string()),
                    pa.array(np.concatenate([x for _, x, _ in parts]).astype(np.int32)),
                    pa.array(np.concatenate([np.full(len(x), v) for x, _, v in parts])),
                    pa.array(list(once), pa.binary()).take(pa.array(at)),
                    pa.array(copies[at]),
                    pa.array(least_ids, pa.int64()).take(pa.array(at)),
                    pa.array([packed[i].tobytes() for i in first[at].tolist()], pa.binary()),
                ],
                ["of", "cell", "visits", "key", "copies", "least_id", "vector"],
            )

    placed = vectors.mapInArrow(
        place, "of string, cell int, visits boolean, key binary, copies long, least_id long, vector binary"
    )
    block_rows = max(1, BLOCK_BYTES // (8 * max(1, size)))
    crowded = placed.groupBy("of", "cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    members = (
        placed.join(F.broadcast(crowded), ["of", "cell"], "left")
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("a", F.least("block", "other"))
        .withColumn("b", F.greatest("block", "other"))
        .withColumn("later", F.col("block") > F.col("other"))
    )
    members = members.select("of", "cell", "a", "b", "later", "visits", "key", "copies", "least_id", "vector")
    found = members.groupBy("of", "cell", "a", "b").applyInArrow(
        _compare(least, size, dtype), "key binary, root binary, n long, least_id long, copies long"
    )
    found = stored(found)

    linked = found.groupBy("key").agg(F.sum("n").alias("n_links"), F.min("least_id").alias("least_id"), F.max("copies").alias("copies"))
    roots = components(found.select("key", "root")).withColumnRenamed("node", "key")
    linked = stored(linked.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    groups = linked.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members"))
    linked = join_repeated(linked, groups, "root", "members", total).select("key", "n_links", "component_id", "copies")

    def name(batches):
        for batch in batches:
            rows, _, _, own_keys = keys(batch)
            # A row that can't link has a key of its own, shorter than any other.
            all_keys = [xxhash.xxh3_64_digest(str(x)) for x in batch.column(0).to_pylist()]
            for i, key in zip(rows.tolist(), own_keys):
                all_keys[i] = key
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_keys, pa.binary())], ["vec_id", "key"])

    rows = vectors.mapInArrow(name, "vec_id long, key binary")
    return join_repeated(rows, linked, "key", "copies", total).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id").eqNullSafe(F.col("vec_id")) | F.col("component_id").isNull(), F.lit(True)).alias("kept"),
    )
