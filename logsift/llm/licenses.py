"""Finds licence notices in documents and tells how much of each is there, and where.

Fingerprints of the notices, chosen by winnowing, form an inverted index.  A
document that shares one with a notice is aligned with it word by word within a
narrow band, so that changed, missing or added words don't hide the notice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.decontaminate import template
from logsift.llm.notices import NOTICES, TELLING
from logsift.llm.text import LOWER, Slice, SpanHash, slices, windows

MATCHES_SCHEMA = "doc_id long, license string, coverage double, start long, stop long, matched_words int"

GRAM = 3
WINNOW = 3  # every run of GRAM + WINNOW - 1 shared words has a fingerprint in common
BAND = 8


def _words(part: Slice):
    """Word hashes without placeholders, starts, ends and text bounds."""
    *_, starts, ends, bounds = template(part)
    return SpanHash(LOWER[part.data])(starts, ends), starts, ends, bounds


def winnow(grams: np.ndarray, width: int = WINNOW) -> np.ndarray:
    """Positions of the least hash of every ``width`` neighbours, the last one among equals."""
    if len(grams) < width:
        return np.array([grams.argmin()]) if len(grams) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(np.arange(len(views)) + width - 1 - views[:, ::-1].argmin(1))


class NoticeIndex:
    """Fingerprints of notices, each with its notice and position."""

    def __init__(self, notices=NOTICES):
        self.names = [name for name, _ in notices]
        self.texts = []
        self.telling = []
        found: dict[int, list[tuple[int, int]]] = {}
        for number, (name, text) in enumerate(notices):
            part = next(slices(pa.array([text])))
            own = _words(part)[0]
            self.texts.append(own.tolist())
            self.telling.append(set(_words(next(slices(pa.array([TELLING.get(name.split("-")[0], "")]))))[0].tolist()))
            grams = windows(own, GRAM)
            for at in winnow(grams).tolist():
                found.setdefault(int(grams[at]), []).append((number, at))
        self.found = found
        self.keys = np.sort(np.array(list(found), np.uint64))

    def same_variant(self, number: int, stretch: list[int]) -> bool:
        """Whether a stretch has the words that tell the notice from other versions and variants, and no others of them."""
        telling = self.telling[number]
        return telling.intersection(stretch) == telling.intersection(self.texts[number])

    def holds(self, grams: np.ndarray) -> np.ndarray:
        return self.keys[np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)] == grams


def align(notice: list[int], text: list[int], shift: int, band: int = BAND) -> list[int]:
    """Positions in ``text`` of the longest common word sequence near the diagonal ``shift``."""
    low, high = max(0, shift - band), min(len(text), shift + len(notice) + band)
    row: list[tuple[int, tuple | None]] = [(0, None)] * (high - low + 1)
    for i, word in enumerate(notice):
        new = row[:]
        for j in range(max(low, shift + i - band), min(high, shift + i + band + 1)):
            k = j - low + 1
            if text[j] == word and row[k - 1][0] + 1 > new[k][0]:
                new[k] = (row[k - 1][0] + 1, (j, row[k - 1][1]))
            if new[k - 1][0] > new[k][0]:
                new[k] = new[k - 1]
        for k in range(min(high, shift + i + band + 1) - low + 1, len(new)):
            new[k] = max(new[k], new[k - 1], key=lambda x: x[0])
        row = new
    places, chain = [], row[-1][1]
    while chain:
        places.append(chain[0])
        chain = chain[1]
    return places[::-1]


def scan_licenses(docs: DataFrame, notices=NOTICES, least_coverage: float = 0.8) -> DataFrame:
    """One row per notice found in a document.

    ``coverage`` is the part of the notice's words that the document has in order;
    ``start`` and ``stop`` are byte offsets of the matched stretch in the text.
    The words that tell versions and variants of a licence apart must be the same.
    Where notices overlap, the one with more matched words is reported.  A null or
    empty text has none; copies and rows with null ids are scanned one by one.
    """
    index = NoticeIndex(notices)

    def scan(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, starts, ends, bounds = _words(part)
                grams = windows(hashes, GRAM)
                owner = np.searchsorted(bounds, np.arange(len(grams)), "right") - 1
                hits = np.flatnonzero(index.holds(grams)) if len(grams) else np.zeros(0, np.int64)
                rows = []
                for doc in np.unique(owner[hits]).tolist():
                    a, b = int(bounds[doc]), int(bounds[doc + 1])
                    seeds = {(n, at - a - p) for at in hits[owner[hits] == doc].tolist() for n, p in index.found[int(grams[at])]}
                    found, tried = [], {}
                    for number, shift in sorted(seeds):
                        if shift - tried.get(number, -BAND * 2) < BAND:
                            continue  # the band around the shift before covers it
                        tried[number] = shift
                        notice = index.texts[number]
                        low = max(0, shift - BAND)
                        text = hashes[a + low : min(b, a + max(0, shift) + len(notice) + BAND)].tolist()
                        places = align(notice, text, shift - low)
                        if len(places) >= least_coverage * len(notice) and index.same_variant(number, text[places[0] : places[-1] + 1]):
                            found.append((len(places), low + places[0], low + places[-1], number))
                    taken: list[tuple[int, int]] = []
                    for n, first, last, number in sorted(found, key=lambda x: (-x[0], -x[0] / len(index.texts[x[3]]), x[1:])):
                        if all(last < x or first > y for x, y in taken):
                            taken.append((first, last))
                            base = int(part.offsets[doc])
                            rows.append(
                                (
                                    part.first + doc,
                                    index.names[number],
                                    n / len(index.texts[number]),
                                    int(starts[a + first]) - base,
                                    int(ends[a + last]) - base,
                                    n,
                                )
                            )
                row, *columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), *map(pa.array, columns, kinds)],
                    ["doc_id", "license", "coverage", "start", "stop", "matched_words"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, MATCHES_SCHEMA)
