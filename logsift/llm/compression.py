"""Quality rules: word and line repetition, and how far a text compresses.

Natural text of a given length compresses within a narrow band.  Text that
compresses more repeats itself; text that hardly compresses is noise.  Both the
whole text and its fixed-size chunks are held against the band for their length.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from logsift.llm.text import SHINGLE, Slice, lines, repeats, slices, totals, windows, word_hashes, words

RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, worst_chunk_ratio double, kept boolean"
)

CHUNK_BYTES = 4096

# The least ratio of raw to compressed size by bytes of text, a little below that of any good labelled document;
# between these sizes it follows the logarithm of the size.  Shorter texts compress no better than noise.
LEAST_RATIOS = {108: 0.93, 128: 0.97, 256: 1.19, 512: 1.36, 1024: 1.56, 2048: 1.75, 4096: 1.94, 8192: 2.05, 16384: 2.15}
_LOG_SIZES, _LEAST = np.log2(list(LEAST_RATIOS)), list(LEAST_RATIOS.values())

# Bytes up to which a greatest ratio holds.
GREATEST_RATIOS = ((256, 2.5), (1024, 2.8), (4096, 3.2), (float("inf"), 4.0))

# One part in this many of a text may lie in chunks outside of their band.
BAD_PART = 10

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def within_band(size: int, ratio: float) -> bool:
    """Whether natural text of ``size`` bytes may compress by ``ratio``."""
    high = next(high for most, high in GREATEST_RATIOS if size <= most)
    return ratio <= high and ratio >= np.interp(np.log2(size), _LOG_SIZES, _LEAST, left=0)


def _counts(part: Slice) -> dict[str, np.ndarray]:
    found, rows = words(part), lines(part)
    docs = np.arange(len(part))
    n_words = np.diff(found.bounds)
    owner = np.repeat(docs, n_words)
    characters = totals((part.data & 0xC0) != 0x80, found.starts, found.ends)

    line_owner = np.repeat(docs, np.diff(rows.bounds))
    has_word = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    keys = word_hashes(part, rows, lower=False)
    later = np.zeros(len(keys), bool)
    later[has_word] = repeats(keys[has_word], line_owner[has_word])[1]

    runs = windows(word_hashes(part, found, lower=False), SHINGLE)
    inside = owner[: len(runs)] == owner[SHINGLE - 1 :] if len(runs) else np.zeros(0, bool)
    twice = np.zeros(len(owner) + 1, np.int64)
    first = np.flatnonzero(inside)[repeats(runs[inside], owner[: len(runs)][inside])[0]]
    np.add.at(twice, first, 1)
    np.add.at(twice, first + SHINGLE, -1)
    covered = np.cumsum(twice)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": totals(characters, found.bounds[:-1], found.bounds[1:]),
        "n_symbols": totals(_SYMBOL[part.data], part.offsets[:-1], part.offsets[1:]),
        "n_dup_lines": totals(later, rows.bounds[:-1], rows.bounds[1:]),
        "n_repeat_words": totals(covered, found.bounds[:-1], found.bounds[1:]),
    }


def _ratios(part: Slice, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the ratio of the whole, the chunk ratio farthest from its band's middle, and the verdict."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False, write_checksum=False).compress
    data = part.data.tobytes()
    whole, worst, good = np.ones(len(part)), np.ones(len(part)), np.ones(len(part), bool)
    for i, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
        if a == b:
            continue
        whole[i] = worst[i] = (b - a) / len(compress(data[a:b]))
        good[i] = within_band(b - a, whole[i])
        if b - a > CHUNK_BYTES:
            n = (b - a) // CHUNK_BYTES  # the last chunk takes the rest
            cuts = [a + k * CHUNK_BYTES for k in range(n)] + [b]
            chunks = [(y - x, (y - x) / len(compress(data[x:y]))) for x, y in zip(cuts, cuts[1:])]
            worst[i] = max((r for _, r in chunks), key=lambda r: abs(np.log(r / 2)))
            bad = sum(size for size, r in chunks if not within_band(size, r))
            good[i] &= BAD_PART * bad <= b - a
    return whole, worst, good


def compression_rules(docs: DataFrame, level: int = 3) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    five-word runs that the text has twice or more.  ``kept`` needs in addition
    that the whole text, and the chunks that make up at least nine tenths of it,
    compress within the band for their size.  A null or empty text has counts of
    0 and isn't kept.  Rows with equal or null ids are judged one by one.
    """

    def judge(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                out = _counts(part)
                out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
                out["ratio"], out["worst_chunk_ratio"], good = _ratios(part, level)
                out["kept"] = good & ~out["base_failed"]
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out.values())], ["doc_id", *out])

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(judge, RULES_SCHEMA)
