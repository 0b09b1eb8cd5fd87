"""Finds documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates, in which numbers, names and units are typed
placeholders.  Windows of template words are joined by their hashes.  A match
counts where each value of the question was replaced by the same value throughout.
Short questions and lists of names or numbers have no telling template; their words
are joined as they are.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.filters import bit_filter
from logsift.llm.text import LOWER, Slice, SpanHash, mix, slices, totals, windows, words

WINDOW = 8
LEAST_LITERAL = 4
LEAST_WORDS = 3  # shorter questions are part of ordinary prose

# Words that count as units of measure, time or money.
UNITS = (
    "mm cm km mg kg ml meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch "
    "inches yard yards gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years mph kmh "
    "dollar dollars euro euros cent cents percent degrees celsius fahrenheit watt watts volt volts"
).split()

NUMBER, UNIT, NAME = 1, 2, 3


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_DIGIT = _table(b"0123456789")
_UPPER = _table(bytes(range(ord("A"), ord("Z") + 1)))
_LOWER = _table(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)))
_MARK = _table(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_CLOSE = _table(b".!?:;|")


def _unit_hashes() -> np.ndarray:
    text = np.frombuffer("".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(x) for x in UNITS])
    return np.sort(SpanHash(text)(np.concatenate(([0], ends[:-1])), ends))


def template(part: Slice) -> tuple[np.ndarray, ...]:
    """Words of all texts: hashes as they are and in the template, kinds (0 for literal words), starts, ends, and each text's words.

    Punctuation around a word is left out and A-Z lower-cased.  A name is a
    capitalised word that doesn't begin a sentence or line.
    """
    found = words(part)
    data, starts, ends = part.data, found.starts.copy(), found.ends.copy()
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint8), starts, ends, found.bounds
    for _ in range(3):
        ends -= _MARK[data[ends - 1]] & (ends - 1 > starts)
        starts += _MARK[data[starts]] & (starts + 1 < ends)
    hashes = SpanHash(LOWER[data])(starts, ends)
    first = np.zeros(len(starts) + 1, bool)
    first[found.bounds] = True
    first = first[:-1]
    feeds = np.cumsum(data == 0x0A)
    first[1:] |= _CLOSE[data[found.ends[:-1] - 1]] | (feeds[found.starts[1:]] > feeds[found.ends[:-1] - 1])
    kinds = np.zeros(len(starts), np.uint8)
    kinds[_UPPER[data[starts]] & _LOWER[data[np.minimum(starts + 1, ends - 1)]] & ~first] = NAME
    units = _unit_hashes()
    kinds[units[np.minimum(np.searchsorted(units, hashes), len(units) - 1)] == hashes] = UNIT
    kinds[totals(_DIGIT[data], starts, ends) > 0] = NUMBER
    slots = mix(np.arange(1, 4, dtype=np.uint64))
    return hashes, np.where(kinds > 0, slots[np.maximum(kinds, 1) - 1], hashes), kinds, starts, ends, found.bounds


def _windows(table: DataFrame, key: str, sizes, keep=None) -> DataFrame:
    """(key, text_key, place, n_windows, size, slots, hash) of windows of words.

    Template windows with enough literal words have ``size`` 0.  ``sizes`` lists the
    lengths of windows of words as they are.  With ``keep`` all windows whose hash it
    lets pass are given; without it, windows of words as they are only for texts
    that have no template window, as long as fits the text.
    """

    def cut(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                literal, hashes, kinds, starts, ends, bounds = template(part)
                counts = np.diff(bounds)
                owner = np.repeat(np.arange(len(part)), counts)
                text, texts = part.data.tobytes(), {}
                has_template = np.zeros(len(part), bool)
                for size in (0, *sizes):
                    length = size or WINDOW
                    runs = windows(literal if size else hashes, length) ^ np.uint64(size)
                    at = np.arange(len(runs))
                    good = owner[at] == owner[at + length - 1]
                    if not size:
                        good &= totals(kinds == 0, at, at + length) >= LEAST_LITERAL
                        has_template[owner[at[good]]] = True
                    elif not keep:
                        good &= (~has_template & (np.minimum(counts, WINDOW) == size))[owner[at]]
                    number = np.bincount(owner[at[good]], minlength=len(part))
                    at = at[good & keep(runs)] if keep else at[good]
                    rows = []
                    for i in at.tolist():
                        d = int(owner[i])
                        if d not in texts:
                            texts[d] = hashlib.md5(text[part.offsets[d] : part.offsets[d + 1]]).digest()
                        slots = [text[starts[k] : ends[k]].decode("utf-8").lower() for k in range(i, i + length) if kinds[k] and not size]
                        rows.append((texts[d], i - int(bounds[d]), int(number[d]), size, slots))
                    if rows:
                        ids = batch.column(0).take(pa.array(part.first + owner[at]))
                        columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds_of)]
                        yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(runs[at].view(np.int64))], names)

    kinds_of = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string())]
    names = [key, "text_key", "place", "n_windows", "size", "slots", "hash"]
    schema = f"{key} long, text_key binary, place long, n_windows long, size int, slots array<string>, hash long"
    return table.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


# Of a stretch's windows those in which each value of the item stands for its most frequent counterpart, of equally frequent ones the least.
_CONSISTENT = """
    filter(windows, w -> forall(w.pairs, p -> not exists(counts, c ->
        c.pair.item_slots = p.item_slots and c.pair.slots <> p.slots
        and (c.n, p.slots) > (element_at(filter(counts, own -> own.pair = p), 1).n, c.pair.slots))))
"""
_COUNTS = """
    transform(array_distinct(flatten(windows.pairs)), x ->
        named_struct('pair', x, 'n', size(filter(flatten(windows.pairs), y -> y = x))))
"""


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item whose template it holds.

    ``share`` is the part of the item's windows found in stretches of the document
    where every number, name and unit of the item is replaced by one and the same
    value; windows with another value don't count.  At least ``least_share`` is
    needed.  ``exact`` tells that no value was replaced.  Items of fewer than eight
    words must occur whole and as they are, and so must runs of eight words of items
    with hardly a word that is no number, name or unit.  ``text_key`` is the MD5 of
    the document's text.  Items of fewer than three words, and null or empty texts,
    match nothing.  Copies of a document are reported one by one; rows with null ids
    are reported with a null id.
    """
    items = _windows(benchmark, "item_id", range(LEAST_WORDS, WINDOW + 1)).select(
        "item_id", F.col("place").alias("item_place"), F.col("n_windows").alias("item_windows"), F.col("slots").alias("item_slots"), "size", "hash"
    )
    sizes = [r.size for r in items.where("size > 0").select("size").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(items.select("hash")))
    found = _windows(docs, "doc_id", sizes, lambda runs: wanted.value(runs)).drop("n_windows", "size")
    window = F.struct("item_place", F.arrays_zip("item_slots", "slots").alias("pairs"))
    stretches = (
        found.join(items, "hash")
        .groupBy("doc_id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(window).alias("windows"), F.max("item_windows").alias("item_windows"))
        .withColumn("counts", F.expr(_COUNTS))
        .withColumn("windows", F.expr(_CONSISTENT))
    )
    return (
        stretches.groupBy("doc_id", "text_key", "item_id")
        .agg(
            (F.size(F.array_distinct(F.flatten(F.collect_list("windows.item_place")))) / F.max("item_windows")).alias("share"),
            F.bool_and(F.forall(F.flatten("windows.pairs"), lambda x: x["item_slots"] == x["slots"])).alias("exact"),
        )
        .where(F.col("share") >= least_share)
    )
