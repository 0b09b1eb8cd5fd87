"""Exact similarity join of documents on their word shingles.

A pair can only link if most shingles of either document occur elsewhere too.
So shingles are first counted over all documents, in blocks of packed numbers;
documents made of unique shingles drop out there.  An index over the rarest
shingles of the others finds groups that may hold links.  Inside a group, sets are
in order of size, so that only those of a fitting size are compared, and the
overlaps of a set are derived from those of the set before it, by the few shingles
in which the two differ.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.graph import components, stored
from logsift.llm.text import release_memory, shingle_sets, slices

BLOCK_BYTES = 4 << 20
GROUP_SETS = 4096

_COUNTS = "chunk long, bucket int, tokens binary, refs binary, counts binary, header boolean, keys binary, sizes binary"


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key that equal sets share."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of ``n`` any linked set must share."""
    return -(-n * percent // 100)


def document_sets(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct shingles and the key of its set, null for an empty set."""

    def keys(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([set_key(x) if len(x) else None for x in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key"],
                )

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(
        keys, "doc_id long, n_shingles long, set_key binary"
    )


def _packed(tokens: np.ndarray) -> bytes:
    """Ascending hashes below 2 ** 56 as the first one, then gaps of as few bytes as the widest needs."""
    if not len(tokens):
        return b""
    gaps = np.diff(tokens)
    width = (int(gaps.max(initial=1)).bit_length() + 7) // 8
    head = int(tokens[0]) | width << 56
    return head.to_bytes(8, "little") + gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    """The hashes that ``_packed`` wrote."""
    if not len(data):
        return np.zeros(0, np.uint64)
    head = int(np.frombuffer(data, "<u8", 1)[0])
    gaps = np.frombuffer(data, np.uint8, offset=8).reshape(-1, head >> 56)
    wide = np.zeros((len(gaps) + 1, 8), np.uint8)
    wide[1:, : head >> 56] = gaps
    tokens = wide.view("<u8").ravel()
    tokens[0] = head & ((1 << 56) - 1)
    return np.cumsum(tokens, dtype=np.uint64)


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column of packed ones, and the row each one is from."""
    parts = [_unpacked(x.as_buffer()) for x in column]
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def _binary(*arrays: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in arrays]


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of one byte; it only serves to put rare shingles first."""
    return np.round(8 * np.log2(counts)).clip(0, 255).astype(np.uint8)


def _joined(column, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and the row each one is from."""
    parts = [np.frombuffer(x.as_buffer(), dtype) if x.is_valid else np.zeros(0, dtype) for x in column]
    return np.concatenate([np.zeros(0, dtype), *parts]), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def repeated_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """The sets that may have a link, each once per block of documents.

    Returns ``set_key``, ``n`` (set size), ``tokens`` (its shingles that occur in
    several sets, packed) and ``rare`` (the rarest of them, of which any linked set
    must share one).
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = max(1, size // BLOCK_BYTES)

    def pack(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(0), BLOCK_BYTES):
                texts = batch.column(0).slice(part.first, len(part))
                sets = {set_key(x): x for piece in slices(texts) for x in shingle_sets(piece) if len(x)}
                if not sets:
                    continue
                tokens = np.concatenate(list(sets.values())) & np.uint64((1 << 56) - 1)
                refs = np.repeat(np.arange(len(sets), dtype=np.int16), [len(x) for x in sets.values()])
                order = np.argsort(tokens, kind="stable")
                tokens, refs = tokens[order], refs[order]
                first = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
                counts = np.diff(first, append=len(tokens))
                shared = np.repeat(counts > 1, counts)
                # A shingle of one set here carries the set; one of several sets carries their number, negative.
                sent, notes = tokens[first], np.where(counts > 1, -counts, refs[first]).astype(np.int16)
                which = (sent >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(which)) + 1
                rows = [
                    (chunk, k, _packed(t), r.tobytes(), None, False, None, None)
                    for k, t, r in zip(which[np.append(0, cuts)].tolist(), np.split(sent, cuts), np.split(notes, cuts))
                ]
                sizes = np.array([len(x) for x in sets.values()], np.int32)
                rows.append(
                    (chunk, chunk % buckets, _packed(tokens[shared]), refs[shared].tobytes(), None, True, b"".join(sets), sizes.tobytes())
                )
                chunk += 1
                yield _batch(rows)

    def _batch(rows):
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_(), pa.binary(), pa.binary()]
        names = ["chunk", "bucket", "tokens", "refs", "counts", "header", "keys", "sizes"]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    def count(table):
        release_memory()
        head = table.filter(table["header"])
        table = table.filter(pc.invert(table["header"]))
        tokens, row = _tokens(table["tokens"])
        notes, _ = _joined(table["refs"], np.int16)
        order = np.argsort(tokens, kind="stable")
        tokens, row, notes = tokens[order], row[order], notes[order]
        first = np.flatnonzero(np.concatenate((tokens[:1] == tokens[:1], tokens[1:] != tokens[:-1])))
        sums = np.add.reduceat(np.maximum(-notes.astype(np.int64), 1), first) if len(first) else first
        df = np.repeat(sums, np.diff(first, append=len(tokens)))
        keep = df > 1
        tokens, row, notes, df = tokens[keep], row[keep], notes[keep], df[keep]
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, table.num_rows))
        parts = [np.split(x[order], cuts) for x in (tokens, notes, _rarity(df))]
        chunks = table["chunk"].to_pylist()
        rows = [(c, 0, _packed(t), *_binary(*x), False, None, None) for c, t, *x in zip(chunks, *parts) if len(t)]
        return pa.concat_tables([head, pa.Table.from_batches([_batch(rows)])]) if rows else head

    def gather(table):
        release_memory()
        names = ["set_key", "n", "tokens", "rare"]
        kinds = [pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        head = table.filter(table["header"])
        table = table.filter(pc.invert(table["header"]))
        tokens, notes, df = _tokens(table["tokens"])[0], _joined(table["refs"], np.int16)[0], _joined(table["counts"], np.uint8)[0]
        own, refs = _tokens(head["tokens"])[0], _joined(head["refs"], np.int16)[0]
        several = notes < 0
        order = np.argsort(tokens[several])
        own_df = df[several][order][np.searchsorted(tokens[several][order], own)]
        tokens, refs = np.concatenate([tokens[~several], own]), np.concatenate([notes[~several], refs])
        df = np.concatenate([df[~several], own_df])
        order = np.lexsort((tokens, df, refs))
        tokens, refs = tokens[order], refs[order]
        keys, sizes = head["keys"][0].as_py(), np.frombuffer(head["sizes"][0].as_buffer(), np.int32)
        bounds = np.searchsorted(refs, np.arange(len(sizes) + 1))
        spare = np.diff(bounds) - _needed(sizes, percent)
        rows = []
        for i in np.flatnonzero(spare >= 0).tolist():
            x = tokens[bounds[i] : bounds[i + 1]]
            rows.append((keys[16 * i : 16 * i + 16], sizes[i], _packed(np.sort(x)), x[: spare[i] + 1].astype(np.int64)))
        return pa.table([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], names)

    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(pack, _COUNTS)
        .groupBy("bucket")
        .applyInArrow(count, _COUNTS)
        .groupBy("chunk")
        .applyInArrow(gather, "set_key binary, n int, tokens binary, rare array<long>")
    )


class SizeOrderedIndex:
    """Overlaps of sets with all sets of a group, which must come in ascending order of size."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        tokens, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        self.sets = np.split(inverse, np.cumsum([len(x) for x in sets])[:-1])
        self.lists = owners[np.argsort(inverse, kind="stable")]
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(inverse, minlength=len(tokens)))))
        self.seen = np.zeros(len(tokens), bool)
        self.last: np.ndarray | None = None

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        a, b = self.bounds[tokens], self.bounds[tokens + 1]
        at = np.repeat(b - np.cumsum(b - a), b - a) + np.arange((b - a).sum())
        return np.bincount(self.lists[at], minlength=len(self.sets))

    def overlaps(self, i: int) -> np.ndarray:
        """How many shingles set ``i`` shares with every set, derived from the set asked for before if that is shorter."""
        own = self.sets[i]
        if self.last is not None:
            self.seen[self.last] = True
            common = self.seen[own]
            added = own[~common]
            self.seen[own] = False
            removed = self.last[self.seen[self.last]]
            self.seen[self.last] = False
            if len(added) + len(removed) < len(own):
                self.found = self.found + self._count(added) - self._count(removed)
                self.last = own
                return self.found
        self.last, self.found = own, self._count(own)
        return self.found

    def linked(self, i: int, percent: int) -> np.ndarray:
        """The later sets that link with set ``i``; counts of sets beyond the size limit are left out."""
        end = np.searchsorted(self.sizes, self.sizes[i] * 100 // percent, "right")
        shared = self.overlaps(i)[i + 1 : end]
        union = self.sizes[i] + self.sizes[i + 1 : end] - shared
        return i + 1 + np.flatnonzero(100 * shared >= percent * union)


def _links(percent: int):
    """A function that labels the sets of one group with the least set they reach by links within it."""

    def find(table):
        table = table.sort_by([("n", "ascending"), ("set_key", "ascending")])
        sizes = table["n"].to_numpy().astype(np.int64)
        index = SizeOrderedIndex([_unpacked(x.as_buffer()) for x in table["tokens"]], sizes)
        labels = np.arange(len(sizes))
        for i in range(len(sizes)):
            found = np.unique(labels[np.append(index.linked(i, percent), i)])
            if len(found) > 1:
                labels[np.isin(labels, found)] = found[0]
        moved = np.flatnonzero(labels != np.arange(len(sizes)))
        keys = table["set_key"].combine_chunks()
        return pa.table({"a": keys.take(pa.array(moved)), "b": keys.take(pa.array(labels[moved]))})

    return find


def _linked(sets: DataFrame, by: list[str], percent: int) -> DataFrame:
    return sets.select(*by, "set_key", "n", "tokens").groupBy(*by).applyInArrow(_links(percent), "a binary, b binary")


def _links_across_blocks(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links that join components of groups too large for one task, given those within blocks.

    First some sets of each group's largest component are held against all blocks;
    nearly all sets of a group of near copies join it there.  Then all sets that
    still stand outside are held against all blocks.
    """
    for pivots in (GROUP_SETS // 8, None):
        roots = components(links).withColumnRenamed("node", "set_key")
        placed = sets.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        counts = placed.groupBy("group", "root").count()
        largest = counts.groupBy("group").agg(F.max_by("root", F.struct("count", "root")).alias("root"))
        if pivots:
            share = counts.join(largest, ["group", "root"]).withColumn("share", F.lit(pivots) / F.col("count"))
            chosen = placed.join(share, ["group", "root"]).where(
                F.pmod(F.xxhash64("set_key", F.lit(7)), F.lit(1 << 20)) < F.col("share") * (1 << 20)
            )
        else:
            chosen = placed.join(largest, ["group", "root"], "left_anti")
        chosen = stored(chosen.select("group", "blocks", "set_key", "n", "tokens"))
        parts = chosen.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("parts"))
        asked = chosen.join(parts, "group").select(
            "group",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("set_key", F.lit(11)), F.col("parts")).cast("int").alias("part"),
            "set_key",
            "n",
            "tokens",
        )
        others = sets.join(parts, "group").select(
            "group", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "set_key", "n", "tokens"
        )
        both = asked.union(others).dropDuplicates(["group", "block", "part", "set_key"])
        links = stored(links.union(_linked(both, ["group", "block", "part"], percent)))
    return links


def similar_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Label every document with the least ``doc_id`` it reaches over links.

    Two documents link if their sets of five-word shingles share at least
    ``percent`` in a hundred of their union; words are compared with A-Z
    lower-cased.  A text of fewer than five words has its word sequence as one
    shingle.  A document without words links with nothing and is its own
    component.  Copies always link; rows with null ids take part, and a component
    of such rows only has a null label.
    """
    keys = stored(document_sets(docs))
    sets = stored(repeated_shingles(docs, percent).dropDuplicates(["set_key"]))
    posts = sets.select(F.explode("rare").alias("token"), "set_key")
    heads = posts.groupBy("token").agg(F.min("set_key").alias("head"), F.max("set_key").alias("tail")).where("head <> tail")
    near = posts.join(heads.select("token", "head"), "token").where("set_key <> head").select("set_key", "head").distinct()
    groups = stored(components(near))
    members = groups.union(groups.select("root", "root").distinct()).toDF("set_key", "group")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    members = (
        sets.drop("rare")
        .join(members.join(sizes, "group"), "set_key")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    )
    members = stored(members)
    links = stored(_linked(members, ["group", "block"], percent))
    large = members.where("blocks > 1")
    if large.limit(1).count():
        links = _links_across_blocks(large, links, percent)

    roots = components(links).withColumnRenamed("node", "set_key")
    labelled = keys.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    labels = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(labels, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
