"""Removes every byte that lies in a long string which occurs twice in the corpus.

Equal strings of ``length`` bytes have the same least hash among the short runs of
bytes in them.  So texts are cut into stretches by that hash, and only stretches
whose hash occurs again are sent on.  A passage that very many texts share makes as
many different stretches with one hash, as each goes on into the text around; these
are cut finer, by the bytes in common, until few meet.  Stretches with one hash meet in one place;
there a two-stage suffix sort puts equal strings side by side, and the common
prefix of neighbours tells where a repeated string starts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.filters import BitFilter, bit_filter
from logsift.llm.graph import stored
from logsift.llm.text import Slice, SpanHash, mix, release_memory, slices

RUN = 40
BUCKET_BYTES = 4 << 20
COMPARED_BYTES = 1 << 19  # about so many are sorted at once; sorting takes some hundred times as much memory
CROWD = 2000  # so many different stretches with one hash are cut finer
FINE = 16  # string starts in a finer stretch


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` suffixes of ``data`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successor are compared.  The order of the
    others follows from a scan over the buckets of equal first bytes: a suffix
    larger than its successor stands in its bucket as its successor stands in the
    whole order.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(data[:-1] != data[1:], True)
    run_end = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(data[:-1] < data[1:], False)[run_end]
    # The order of a wanted suffix rests on those behind it, up to the first one that is compared.
    last_wanted = np.maximum.accumulate(np.where(wanted, np.arange(n), -1))
    last_smaller = np.maximum.accumulate(np.where(smaller, np.arange(n), -1))
    needed = wanted.copy()
    needed[1:] |= last_wanted[1:] > last_smaller[:-1]

    text = data.tobytes()
    direct = np.flatnonzero(smaller & needed)
    keys = [text[i : i + depth] for i in direct.tolist()]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
    direct = np.split(direct, np.cumsum(np.bincount(data[direct], minlength=256))[:-1])

    induced = needed & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[-1]:
        waiting[data[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        larger = list(waiting[byte])
        level = np.concatenate(larger) if larger else np.zeros(0, np.int64)
        while len(level):
            level = level[level > 0] - 1
            level = level[induced[level] & (data[level] == byte)]
            larger.append(level)
        bucket = np.concatenate([*larger, direct[byte]])
        done.append(bucket[wanted[bucket]])
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for part in np.split(before, np.flatnonzero(np.diff(first)) + 1) if len(before) else ():
            waiting[data[part[0]]].append(part)
    return np.concatenate(done)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many first bytes each suffix in ``order`` shares with the one before it, ``depth`` at most."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + depth + 1,), (1,))
    shared = np.zeros(len(order), np.int64)
    open_pairs = np.arange(1, len(order))
    for at in range(0, depth, 8):
        differ = words[order[open_pairs] + at] ^ words[order[open_pairs - 1] + at]
        ended = differ != 0
        low = differ[ended] & (~differ[ended] + np.uint64(1))
        shared[open_pairs[ended]] += np.log2(low.astype(float)).astype(np.int64) >> 3
        open_pairs = open_pairs[~ended]
        shared[open_pairs] += 8
    room = len(data) - order
    return np.minimum(np.minimum(shared, depth), np.minimum(room, np.concatenate((room[:1], room[:-1]))))


class _Stretches:
    """Runs of string starts with one least hash.

    For each run: its ``key``, the ``first`` start, the ``count`` of starts, the
    ``owner`` (which text), and ``again``, whether the least hash recurs inside.
    """

    def __init__(self, part: Slice, length: int):
        self.length, self.spans = length, SpanHash(part.data)
        least, covered, width = self.spans.fixed(RUN), 1, length - RUN + 1
        place = np.arange(len(least), dtype=np.int32)
        if len(least) < width:
            self.key, self.first, self.count, self.owner, self.again = (np.zeros(0, k) for k in (np.uint64, int, int, int, bool))
            return
        while covered < width:
            step = min(covered, width - covered)
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            covered += step
        stops = np.maximum(part.offsets[1:] - length + 1, part.offsets[:-1])  # where the string starts of each text end
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        cuts = np.unique(np.concatenate([cuts, part.offsets[:-1], stops]))
        first, stop = cuts[:-1], cuts[1:]
        owner = np.searchsorted(part.offsets, first, "right") - 1
        inside = stop <= stops[owner]
        self.first, self.count, self.owner = first[inside], (stop - first)[inside], owner[inside]
        # Least hashes crowd at the low end of the range; mixed, they spread over filters and buckets.
        self.key = mix(least[self.first])
        self.again = place[self.first + self.count - 1] > place[self.first]
        self.place = place

    def whole(self, at: np.ndarray) -> np.ndarray:
        """The hash of all bytes of each stretch."""
        return self.spans(self.first[at], self.first[at] + self.count[at] + self.length - 1)

    def refine(self, hot: np.ndarray) -> int:
        """Cut the ``hot`` stretches finer, put them last and tell how many they became.

        Starts are cut by how far they are from the place of the least hash.  The key
        is then the hash of the bytes that all strings of a finer stretch share.
        """
        if not hot.any():
            return 0
        first, count = self.first[hot], self.count[hot]
        begin = np.cumsum(count) - count
        starts = np.repeat(first - begin, count) + np.arange(count.sum())
        shared = self.place[starts] - (self.place[starts] - starts) // FINE * FINE
        new = np.append(True, shared[1:] != shared[:-1])
        new[begin] = True
        at = np.flatnonzero(new)
        self.key = np.append(self.key[~hot], self.spans(shared[at], shared[at] + self.length - FINE + 1))
        self.first = np.append(self.first[~hot], starts[at])
        self.count = np.append(self.count[~hot], np.diff(at, append=len(starts)))
        self.owner = np.append(self.owner[~hot], np.repeat(self.owner[hot], count)[at])
        self.again = np.append(self.again[~hot], np.zeros(len(at), bool))
        return len(at)


def _repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` bytes also start elsewhere in the pieces."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(x) for x in pieces])
    wanted = np.ones(len(data), bool)
    for end in ends.tolist():
        wanted[end - length + 1 : end] = False
    order = suffix_order(data, wanted, length)
    same = common_prefixes(data, order, length) >= length
    found = np.zeros(len(data), bool)
    found[order[same]] = True
    found[order[:-1][same[1:]]] = True
    return [x[: len(x) - length + 1] for x in np.split(found, ends[:-1])]


def _crowded(texts: DataFrame, frequent: DataFrame, length: int) -> tuple[BitFilter, DataFrame] | None:
    """Which of the ``frequent`` hashes have more than ``CROWD`` different stretches, and the hashes of finer ones that recur."""
    if frequent.isEmpty():
        return None
    wanted = bit_filter(frequent, bits=22)

    def refine(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                found = _Stretches(part, length)
                hot = wanted(found.key)
                if not hot.any():
                    continue
                whole = np.unique(np.stack([found.key[hot], found.whole(hot)]), axis=1)
                finer = found.refine(hot)
                fine, n = np.unique(found.key[-finer:], return_counts=True)
                columns = [pa.array(np.append(whole[0], fine).view(np.int64))]
                columns.append(pa.array([*whole[1].view(np.int64).tolist(), *[None] * len(fine)], pa.int64()))
                columns.append(pa.array(np.append(np.zeros(whole.shape[1], np.int64), n)))
                yield pa.RecordBatch.from_arrays(columns, ["hash", "whole", "n"])

    refined = stored(texts.select("text").mapInArrow(refine, "hash long, whole long, n long"))
    different = refined.where("whole is not null").select("hash", "whole").distinct().groupBy("hash").count()
    found = stored(different.where(F.col("count") > CROWD).select("hash"))
    if found.isEmpty():
        return None
    # What is in this filter is also in the one above, as they have one size, so all finer stretches sent were counted.
    finer = refined.where("whole is null").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    return bit_filter(found, bits=22), finer.select("hash")


_PACKED = "bucket int, hashes binary, sizes binary, data binary, notes binary, which binary, keys binary, starts binary"
_SPANS = "text_key binary, start long, stop long"


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """The byte ranges that strings of ``length`` bytes with a second occurrence cover.

    One row per text with any: ``text_key`` (the MD5 of the text) and ``spans``,
    which may overlap and come in no order.
    """
    texts = docs.select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)

    def hashes(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                found = _Stretches(part, length)
                own, n = np.unique(np.concatenate([found.key, found.key[found.again]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], ["hash", "n"])

    seen = texts.select("text").mapInArrow(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    seen = stored(seen.where("n > 1"))
    found = _crowded(texts, seen.where(F.col("n") > CROWD).select("hash"), length)
    crowded, finer = found or (None, seen.select("hash").limit(0))
    recurs = docs.sparkSession.sparkContext.broadcast(bit_filter(seen.select("hash").union(finer)))

    def send(batches):
        for batch in batches:
            keys = batch.column(0)
            for part in slices(batch.column(1)):
                found = _Stretches(part, length)
                if crowded:
                    found.refine(crowded(found.key))
                at = np.flatnonzero(recurs.value(found.key))
                if not len(at):
                    continue
                least, starts, owner, again = (x[at] for x in (found.key, found.first, found.owner, found.again))
                ends = starts + found.count[at] + length - 1
                _, first, which, copies = np.unique(found.whole(at), return_index=True, return_inverse=True, return_counts=True)
                notes = (again[first] + 2 * (copies > 1)).astype(np.uint8)
                bucket = ((least[first] >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                which = rank[which]
                by = np.argsort(which, kind="stable")
                text = part.data.tobytes()
                own_keys = np.array([x if x else b"" for x in keys.slice(part.first, len(part)).to_pylist()], "S16").view("u1").reshape(-1, 16)
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                uses = np.searchsorted(which[by], cuts)
                rows = []
                for a, b, c, d in zip(cuts[:-1].tolist(), cuts[1:].tolist(), uses[:-1].tolist(), uses[1:].tolist()):
                    own, use = first[order[a:b]], by[c:d]
                    begin = starts[use] - part.offsets[owner[use]]
                    rows.append(
                        (
                            int(bucket[order[a]]),
                            least[own].tobytes(),
                            (ends - starts)[own].astype(np.int32).tobytes(),
                            b"".join([text[x:y] for x, y in zip(starts[own].tolist(), ends[own].tolist())]),
                            notes[order[a:b]].tobytes(),
                            (which[use] - a).astype(np.int32).tobytes(),
                            own_keys[owner[use]].tobytes(),
                            begin.astype(np.int64).tobytes(),
                        )
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 7)],
                    ["bucket", "hashes", "sizes", "data", "notes", "which", "keys", "starts"],
                )

    def compare(table):
        release_memory()
        ids: dict[bytes, int] = {}
        hashes, again, copies, uses = [], [], [], []
        for row in table.to_pylist():
            at, own = 0, []
            for h, n, note in zip(
                np.frombuffer(row["hashes"], np.uint64).tolist(), np.frombuffer(row["sizes"], np.int32).tolist(), row["notes"]
            ):
                piece = row["data"][at : at + n]
                at += n
                i = ids.setdefault(piece, len(ids))
                if i == len(hashes):
                    hashes.append(h)
                    again.append(bool(note & 1))
                    copies.append(0)
                copies[i] += 2 if note & 2 else 1
                own.append(i)
            uses.append((np.array(own)[np.frombuffer(row["which"], np.int32)], row["keys"], np.frombuffer(row["starts"], np.int64)))
        pieces = list(ids)
        _, group, members = np.unique(np.array(hashes, np.uint64), return_inverse=True, return_counts=True)
        mixed = np.flatnonzero((members[group] > 1) | np.array(again, bool))
        found: list = [None] * len(pieces)
        mixed = mixed[np.argsort(group[mixed], kind="stable")]
        sizes = np.cumsum([len(pieces[i]) for i in mixed.tolist()])
        first = np.diff(group[mixed], prepend=-1) > 0
        batch = np.maximum.accumulate(np.where(first, sizes // COMPARED_BYTES, 0)) if len(mixed) else sizes
        for part in np.split(mixed, np.flatnonzero(np.diff(batch)) + 1) if len(mixed) else ():
            for i, starts in zip(part.tolist(), _repeated_starts([pieces[i] for i in part.tolist()], length)):
                found[i] = starts
        bounds = []
        for i, piece in enumerate(pieces):
            if copies[i] > 1:
                bounds.append(np.array([[0, len(piece)]]))
            elif found[i] is None or not found[i].any():
                bounds.append(np.zeros((0, 2), np.int64))
            else:
                turns = np.flatnonzero(np.diff(found[i].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                bounds.append(turns + [0, length - 1])
        n_bounds = np.array([len(x) for x in bounds], np.int64)
        first = np.concatenate(([0], np.cumsum(n_bounds)))
        flat = np.concatenate(bounds)
        out: tuple[list, list, list] = ([], [], [])
        for own, keys, starts in uses:
            n = n_bounds[own]
            at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            who = np.repeat(np.arange(len(own)), n)
            out[0].append(np.frombuffer(keys, "u1").reshape(-1, 16)[who])
            out[1].append(starts[who] + flat[at, 0])
            out[2].append(starts[who] + flat[at, 1])
        keys = np.concatenate(out[0])
        keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))])
        return pa.table({"text_key": keys.cast(pa.binary()), "start": np.concatenate(out[1]), "stop": np.concatenate(out[2])})

    spans = texts.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(compare, _SPANS)
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _cut(texts: Column, spans: Column, as_text: bool) -> Column:
    """Each text's bytes outside of its spans, and what lay inside."""
    sizes = ["n_bytes", "n_removed", "n_spans"]
    result = T.StructType([*(T.StructField(x, T.LongType()) for x in sizes), T.StructField("kept", T.StringType() if as_text else T.BinaryType())])

    @F.arrow_udf(result)
    def cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for text, start, stop in zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist()):
            data = (text or "").encode("utf-8")
            left, end, n = [], 0, 0
            for a, b in sorted(zip(start or (), stop or ())):
                if a > end or not n:
                    left.append(data[end:a])
                    n += 1
                end = max(end, b)
            left.append(data[end:])
            kept = b"".join(left)
            rows.append((len(data), len(data) - len(kept), n, kept.decode("utf-8", "ignore") if as_text else kept))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string() if as_text else pa.binary()]
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], [*sizes, "kept"])

    return cut(texts, spans["start"], spans["stop"])


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """What is left of each text once strings that repeat in the corpus are gone.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere in the corpus, in another text or the same; strings are judged on
    the input, and never cross texts.  Returns ``doc``, a struct of all columns of
    ``docs``, and ``rest`` with ``kept`` (the remaining bytes, in order),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).  A null text counts
    as empty; an empty or short text stays as it is.  All copies of a text of
    ``length`` bytes or more become empty.  With ``as_text``, ``kept`` is a string
    without the characters of which only a part is left.
    """
    spans = stored(repeated_spans(docs, length))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("text_key", F.unhex(F.md5(F.col("doc.text").cast("binary"))))
    rest = _cut(F.col("doc.text").cast("string"), F.col("spans"), as_text)
    return rows.join(spans, "text_key", "left").select("doc", rest.alias("rest"))
