"""Packs documents into training windows together with lexically similar ones.

Documents are dealt into shards by content, each with a BM25 index of its own over
token ids.  A window starts with a seed document; the index returns the most similar
documents that no window has used yet, and they fill the window greedily.  The
last one is cut where the window ends, and its rest is the next seed.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.text import release_memory
from logsift.llm.tokens import encoded, forget_tokenizer
from logsift.llm.topics import shard_tree

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

SHARD_BYTES = 8 << 20


class Bm25Index:
    """An inverted index from token id to the documents that hold it, with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        terms, counts = [], []
        for ids in docs:
            ids = np.sort(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids, kind="stable")
            first = np.flatnonzero(np.concatenate((ids[:1] == ids[:1], ids[1:] != ids[:-1])))
            terms.append(ids[first])
            counts.append(np.diff(first, append=len(ids)))
        self.terms = terms
        n_terms = np.array([len(x) for x in terms])
        lengths = np.array([len(x) for x in docs], float)
        term, tf = np.concatenate(terms), np.concatenate(counts)
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), n_terms)
        order = np.argsort(term, kind="stable")
        df = np.bincount(term)
        self.idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5))
        self.idf[df < 2] = 0  # no other document has it
        norm = k1 * (1 - b + b * lengths / lengths.mean())
        self.weights = (self.idf[term] * tf * (k1 + 1) / (tf + norm[owner]))[order].astype(np.float32)
        self.docs = owner[order]
        self.bounds = np.concatenate(([0], np.cumsum(df)))
        # Terms of many documents have a full row of weights, which adds up faster than a list.
        common = np.flatnonzero(df * 8 > len(docs))
        self.row = np.full(len(df), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        for row, (a, b) in zip(self.rows, zip(self.bounds[common].tolist(), self.bounds[common + 1].tolist())):
            row[self.docs[a:b]] = self.weights[a:b]

    def scores(self, doc: int) -> np.ndarray:
        """The score of every document for all terms of ``doc``."""
        own = self.terms[doc]
        own = own[self.idf[own] > 0]
        row = self.row[own]
        a, b = self.bounds[own[row < 0]], self.bounds[own[row < 0].astype(np.int64) + 1]
        at = np.repeat(b - np.cumsum(b - a), b - a) + np.arange((b - a).sum())
        found = np.bincount(self.docs[at], self.weights[at], len(self.terms)).astype(np.float32)
        return found + self.rows[row[row >= 0]].sum(0)


def fill_windows(docs: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Cut and order documents so that every window but the last is full.

    Returns (document, start, length, window number, offset in the window);
    every id of every document is in exactly one piece.  Where no unused
    document shares a term with the window's first one, those like the latest one
    follow, and where there are none either, the next unused one.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    if not docs:
        return pieces
    index = Bm25Index(docs)
    unused = np.ones(len(docs), np.float32)
    sizes = [len(x) for x in docs]
    following = 0
    seed, start, number, offset = 0, 0, 0, 0
    unused[0] = 0
    scores, asked = None, -1
    while True:
        length = min(sizes[seed] - start, window - offset)
        if length:
            pieces.append((seed, start, length, number, offset))
        start, offset = start + length, offset + length
        if offset == window:
            number, offset, scores = number + 1, 0, None
        if start < sizes[seed]:
            continue  # the rest of a cut document starts the next window
        if scores is None:
            scores, asked = index.scores(seed), seed
        scores *= unused
        best = int(scores.argmax())
        if scores[best] <= 0 and asked != seed:
            scores, asked = index.scores(seed) * unused, seed
            best = int(scores.argmax())
        if scores[best] <= 0:
            while following < len(docs) and not unused[following]:
                following += 1
            if following == len(docs):
                return pieces
            best = following
        unused[best] = 0
        seed, start = best, 0


def pack_similar(docs: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Where each document's token ids go: one row per piece of a document in a window.

    ``start`` and ``length`` count ids of the document, ``end_id`` behind its last
    one included (``doc_tokens`` in all); ``offset`` is the piece's place in the
    window ``sequence_id``.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit numbers.  At most one window per shard is not
    full.  A null or empty text has only ``end_id``; copies and rows with null or
    equal ids are packed one by one; an empty table gives no rows.
    """

    def pack(key, table):
        forget_tokenizer()
        release_memory()
        table = table.sort_by("doc_id")
        ids = [np.frombuffer(x.as_buffer(), "<u4") for x in table["ids"]]
        rows = fill_windows(ids, window)
        doc, start, length, number, offset = (np.array(x, np.int64) for x in zip(*rows))
        sums = [zlib.crc32(ids[d][a : a + n]) for d, a, n, _, _ in rows]
        return pa.table(
            {
                "doc_id": table["doc_id"].take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": np.array([len(x) for x in ids], np.int64)[doc],
                "sequence_id": number + (key[0].as_py() << 32),
                "offset": offset,
            }
        )

    tree = shard_tree(docs, rank_file, SHARD_BYTES)
    shard_of = docs.sparkSession.sparkContext.broadcast(tree) if tree else None
    return encoded(docs, rank_file, SHARD_BYTES, end_id, shard_of).groupBy("shard").applyInArrow(pack, PIECES_SCHEMA)
