"""Vectorised views of text columns: bytes, words, word hashes and shingles.

Arrow hands a Python task the texts of many documents in one buffer.  The
functions here work on slices of that buffer with numpy, so that no Python
statement runs per word.
"""

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE = 5

# White space of words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


_malloc_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system; a worker that waits for its next task would hold on to it."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


@dataclass
class Slice:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column, back to back in ``data``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` has the words ``bounds[d]`` to ``bounds[d + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES, rows: int = 1 << 15) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes and at most ``rows`` texts.

    A null text is empty; a text is never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, n, first + rows)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    release_memory()


def words(part: Slice) -> Words:
    """The runs of bytes that are not white space; a word never crosses texts."""
    n = len(part.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(IS_SPACE[part.data], out=inside[1:-1])
    cut = np.zeros(n + 1, bool)
    cut[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        inverse = pow(_BASE, -1, 1 << 64)
        _POWERS = np.full(size, _BASE, np.uint64)
        _INVERSES = np.full(size, inverse, np.uint64)
        _POWERS[0] = _INVERSES[0] = 1
        np.multiply.accumulate(_POWERS, out=_POWERS)
        np.multiply.accumulate(_INVERSES, out=_INVERSES)
    return _POWERS, _INVERSES


class SpanHash:
    """64-bit hashes of any spans of a byte array, in constant time per span."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` bytes, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


def word_hashes(part: Slice, found: Words, lower: bool = True) -> np.ndarray:
    """One hash per word, of its bytes with A-Z lower-cased if ``lower``."""
    return SpanHash(LOWER[part.data] if lower else part.data)(found.starts, found.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes, also of runs across texts."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def shingle_sets(part: Slice, size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles, in ascending order of their hashes.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    found = words(part)
    hashes = word_hashes(part, found)
    runs = windows(hashes, size)
    sets = []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            sets.append(windows(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def lines(part: Slice) -> Words:
    """The lines of each text, split at line feeds; also an empty text has one line."""
    feeds = np.flatnonzero(part.data == 0x0A)
    starts = np.sort(np.concatenate([part.offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([part.offsets[1:], feeds]), kind="stable")
    bounds = np.searchsorted(feeds, part.offsets) + np.arange(len(part) + 1)
    return Words(starts, ends, bounds)


def totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each span."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ends] - sums[starts]


def repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys their owner has more than once, and which of these aren't the first."""
    own = mix(keys ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    more, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:][same]] = True
    more[order[:-1][same]] = True
    return more | later, later
