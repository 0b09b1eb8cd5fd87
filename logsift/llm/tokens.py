"""Token ids of whole texts, for a byte-level BPE vocabulary given as a rank file."""

import base64
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.text import IS_SPACE, Slice, SpanHash, mix, slices

# How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Lead bytes and ASCII bytes that may belong to white space in Unicode's sense.
_MAY_BE_SPACE = IS_SPACE.copy()
_MAY_BE_SPACE[0x1C:0x20] = True
_MAY_BE_SPACE[0x80:] = True


def _markers(rank_file: str) -> dict[str, int]:
    """Strings with an id of their own, from the vocabulary's JSON file beside the rank file, if there is one."""
    path = os.path.splitext(rank_file)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        text = file.read()
    # Only the short list is parsed: the whole vocabulary would leave each worker with tens of megabytes.
    name = '"added_tokens":'
    start = text.find(name)
    if start < 0:
        return {}
    start = text.index("[", start + len(name))
    return {x["content"]: x["id"] for x in json.JSONDecoder().raw_decode(text, start)[0]}


class BpeTokenizer:
    """Encodes slices of a text column, each distinct piece of text once.

    The vocabulary always starts a new token at a single space between two
    visible characters.  Texts are cut there.  The ids of up to ``max_pieces``
    pieces are remembered; the new distinct pieces of a slice, joined to one
    string, go through the merge rules together.  Texts with a marker such as the end
    of a text, which has an id of its own, are encoded one by one.
    """

    def __init__(self, rank_file: str, max_pieces: int = 500_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=_markers(rank_file))
        self.max_pieces = max_pieces
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the slice in a row, and the offset of each text's first id."""
        ids, offsets = self._encode(part)
        text, marked = part.data.tobytes(), set()
        for marker in self.encoding.special_tokens_set:
            at = text.find(marker.encode())
            while at >= 0:
                marked.add(int(np.searchsorted(part.offsets, at, "right")) - 1)
                at = text.find(marker.encode(), at + 1)
        if marked:
            own = np.split(ids, offsets[1:-1])
            for i in marked:
                whole = text[part.offsets[i] : part.offsets[i + 1]].decode("utf-8")
                own[i] = np.array(self.encoding.encode(whole, allowed_special="all"), np.uint32)
            ids, offsets = np.concatenate(own), np.cumsum([0, *map(len, own)])
        return ids, offsets

    def _encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        data = part.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(part) + 1, np.int64)
        plain = ~_MAY_BE_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 0x20) & plain[:-2] & plain[2:]
        cut[part.offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        cut[:] = False
        cut[part.offsets] = True
        heads = cut[starts]
        text = data.tobytes()

        keys, first, which = np.unique(SpanHash(data)(starts, ends)[~heads], return_index=True, return_inverse=True)
        if len(self.keys) > self.max_pieces:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if new.any():
            self._learn(text, keys[new], starts[~heads][first[new]], ends[~heads][first[new]])
            place = np.searchsorted(self.keys, keys)
        place = place[which]

        # The pieces that begin a text have no space in front and are encoded one by one.
        own = [self._ids(text[a:b]) for a, b in zip(starts[heads].tolist(), ends[heads].tolist())]
        begin, length = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        begin[~heads], length[~heads] = self.begins[place], self.lengths[place]
        length[heads] = [len(x) for x in own]
        begin[heads] = len(self.pool) + np.cumsum(length[heads]) - length[heads]
        pool = np.concatenate([self.pool, *own])
        total = np.concatenate(([0], np.cumsum(length)))
        ids = pool[np.repeat(begin - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, part.offsets)]

    def _learn(self, text: bytes, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids = self._ids(b"".join([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]))
        piece_ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(ends - starts)) + 1
        piece_starts = np.concatenate(([0], piece_ends[:-1]))
        merged = np.concatenate([self.keys, keys])
        order = np.argsort(merged, kind="stable")
        self.keys = merged[order]
        self.begins = np.concatenate([self.begins, piece_starts + len(self.pool)])[order]
        self.lengths = np.concatenate([self.lengths, piece_ends - piece_starts])[order]
        self.pool = np.concatenate([self.pool, ids])

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text.decode("utf-8")), np.uint32)


_LOADED: dict[str, BpeTokenizer] = {}


def tokenizer(rank_file: str) -> BpeTokenizer:
    """The tokenizer of a rank file, loaded once per Python worker; the last one used is kept."""
    if rank_file not in _LOADED:
        _LOADED.clear()
        _LOADED[rank_file] = BpeTokenizer(rank_file)
    return _LOADED[rank_file]


def forget_tokenizer() -> None:
    """Free what a worker holds for encoding, before work of another kind that needs the room."""
    _LOADED.clear()


def encode_column(texts: pa.Array, rank_file: str):
    """Yield (first row, ids, offsets) for slices of a text column; a null text has no ids."""
    encoder = tokenizer(rank_file)
    for part in slices(texts):
        yield part.first, *encoder.encode(part)


ENCODED_SCHEMA = "shard long, doc_id long, ids binary"


def encoded(docs: DataFrame, rank_file: str, shard_bytes: int, end_id: int | None = None, shard_of=None) -> DataFrame:
    """Token ids of every document, dealt evenly into shards of about ``shard_bytes`` of text.

    ``ids`` holds little-endian unsigned 32-bit numbers, with ``end_id`` behind
    the last one if it is given.  A null text counts as empty.  The shard follows
    from the document's id and its place in the input, so equal ids, null ids
    and copies spread like all other rows.  A broadcast function ``shard_of`` of
    token ids, offsets and random keys may choose the shards instead.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / shard_bytes))

    def encode(batches):
        place = TaskContext.get().partitionId() << 32
        end = np.array([] if end_id is None else [end_id], "<u4")
        for batch in batches:
            doc_ids = batch.column(0)
            keys = pc.fill_null(doc_ids, 0).to_numpy(zero_copy_only=False).astype(np.uint64)
            keys = mix(mix(keys) + np.arange(place, place + len(keys), dtype=np.uint64))
            place += len(keys)
            for first, ids, offsets in encode_column(batch.column(1), rank_file):
                n = len(offsets) - 1
                own = keys[first : first + n]
                shard = shard_of.value(ids, offsets, own) if shard_of else (own % np.uint64(shards)).astype(np.int64)
                ids = np.insert(ids, np.repeat(offsets[1:], len(end)), np.tile(end, n)).astype("<u4")
                offsets = (offsets + np.arange(n + 1) * len(end)) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard),
                        doc_ids.slice(first, n),
                        binary_array(ids, offsets),
                    ],
                    ["shard", "doc_id", "ids"],
                )

    return texts.mapInArrow(encode, ENCODED_SCHEMA)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte ranges between ``offsets`` of an array's buffer, as a binary column."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
