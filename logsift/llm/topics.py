"""Deals documents into shards of even size so that similar ones come together.

A document is a point: the sum of fixed random directions of its token ids, of
which telling ones weigh most.  A sample of the documents is halved again and
again across the direction in which it spreads most, until each part stands for
one shard; every document then follows the same cuts.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.graph import stored
from logsift.llm.tokens import encoded

DIMENSIONS = 64
SAMPLED = 32  # documents a shard


def points(ids: np.ndarray, offsets: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The point of each document, of length one; a document without telling ids is at zero."""
    n = len(offsets) - 1
    size = len(directions)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    own = np.sort(owner * size + np.minimum(ids, size - 1))
    first = np.flatnonzero(np.concatenate((own[:1] == own[:1], own[1:] != own[:-1])))
    tf = np.diff(first, append=len(own))
    owner, term = np.divmod(own[first], size)
    found = np.zeros((n, directions.shape[1]), np.float32)
    if len(owner):
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        found[owner[heads]] = np.add.reduceat(directions[term] * (tf / (tf + 1.2)).astype(np.float32)[:, None], heads)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class ShardTree:
    """Cuts of the space of documents; a part that no cut can divide, such as many copies, has several shards."""

    directions: np.ndarray
    cuts: list[np.ndarray] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)
    below: list[tuple[int, int]] = field(default_factory=list)  # the two parts of a cut, or first shard and number of shards
    is_cut: list[bool] = field(default_factory=list)

    def grow(self, found: np.ndarray, sizes: np.ndarray, shards: int, first: int = 0) -> int:
        """Divide the sampled points into ``shards`` parts of about equal total size; returns the node's number."""
        node = len(self.is_cut)
        self.cuts.append(np.zeros(found.shape[1], np.float32))
        self.limits.append(0.0)
        self.below.append((first, shards))
        self.is_cut.append(False)
        if shards < 2 or len(found) < 2:
            return node
        centred = found - found.mean(0)
        cut = np.linalg.eigh(centred.T @ centred)[1][:, -1].astype(np.float32)
        along = found @ cut
        order = np.argsort(along, kind="stable")
        gaps = np.flatnonzero(np.diff(along[order]) > 1e-4) + 1
        if not len(gaps):
            return node
        total = np.cumsum(sizes[order])
        at = gaps[np.abs(total[gaps - 1] - total[-1] * (shards // 2) / shards).argmin()]
        left = min(max(round(shards * total[at - 1] / total[-1]), 1), shards - 1)
        self.cuts[node], self.limits[node], self.is_cut[node] = cut, float(along[order[at - 1 : at + 1]].mean()), True
        a, b = order[:at], order[at:]
        self.below[node] = (self.grow(found[a], sizes[a], left, first), self.grow(found[b], sizes[b], shards - left, first + left))
        return node

    def __call__(self, ids: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The shard of each document; ``keys`` are random numbers that choose among the shards of one part."""
        found = points(ids, offsets, self.directions)
        cuts, limits, below, is_cut = (np.array(x) for x in (self.cuts, self.limits, self.below, self.is_cut))
        node = np.zeros(len(found), np.int64)
        while (moving := np.flatnonzero(is_cut[node])).size:
            own = node[moving]
            right = np.einsum("ij,ij->i", found[moving], cuts[own]) > limits[own]
            node[moving] = below[own, right.astype(int)]
        first, shards = below[node].T
        return first + (keys % shards.astype(np.uint64)).astype(np.int64)


def shard_tree(docs: DataFrame, rank_file: str, shard_bytes: int) -> ShardTree | None:
    """Cuts for shards of about ``shard_bytes`` of text; None if one shard is enough."""
    size, n = docs.agg(F.sum(F.octet_length(F.col("text").cast("string"))), F.count("*")).first()
    shards = max(1, round((size or 0) / shard_bytes))
    if shards == 1:
        return None
    sample = docs.sample(min(1.0, max(SAMPLED * shards, 2000) / n), seed=1)
    sample = stored(encoded(sample, rank_file, shard_bytes).select("ids"))

    def count(batches):
        for batch in batches:
            own = [np.unique(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(0)]
            term, df = np.unique(np.concatenate([np.zeros(0, "<u4"), *own]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int64)), pa.array(df)], ["term", "df"])

    found = sample.mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    term, df = found["term"].to_numpy(), found["df"].to_numpy()
    sampled = sample.count()
    weights = np.zeros(int(term.max(initial=0)) + 2, np.float32)  # the last stands for ids that the sample lacks
    weights[term] = np.where(df > 1, np.log1p((sampled - df + 0.5) / (df + 0.5)) ** 2, 0)
    directions = np.random.default_rng(1).standard_normal((len(weights), DIMENSIONS), np.float32) * weights[:, None]
    shared = docs.sparkSession.sparkContext.broadcast(directions)

    def place(batches):
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(0)]
            sizes = np.array([len(x) for x in own], np.int64)
            at = points(np.concatenate([np.zeros(0, "<u4"), *own]), np.concatenate(([0], np.cumsum(sizes))), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([at.tobytes()]), pa.array([sizes.tobytes()])], ["points", "sizes"])

    rows = sample.mapInArrow(place, "points binary, sizes binary").collect()
    tree = ShardTree(directions)
    at = np.frombuffer(b"".join(r.points for r in rows), np.float32).reshape(-1, DIMENSIONS)
    tree.grow(at, np.frombuffer(b"".join(r.sizes for r in rows), np.int64) + 1, shards)
    return tree
