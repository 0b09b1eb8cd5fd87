"""Language spans of mixed-language text, and each document's main language.

The script a word is written in narrows the languages it can be in.  Character
n-grams score it in each of them, and a Viterbi pass over a text's words, with a
penalty for every change of language, labels its spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.text import LOWER, SLICE_BYTES, Slice, slices, totals, words

SPANS_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<lang: string, first_word: int, n_words: int>>"
)

UNDETERMINED = "und"

N_BUCKETS = 1 << 16

# Unicode ranges of scripts: first and last code point.  Where two share a run of 64 code points, the later one has it.
SCRIPTS = {
    "Latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x2BF), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x5C0, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x740, 0x77F)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Burmese": ((0x1000, 0x109F),),
    "Georgian": ((0x10C0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x137F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Mongolian": ((0x1800, 0x18AF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x3FFFF)),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7A3)),
}
# Code points that are no letters: signs of Latin-1, punctuation and symbols, emoji.
SYMBOLS = ((0x80, 0xBF), (0x2000, 0x2BFF), (0x3000, 0x303F), (0xFE00, 0xFE3F), (0x1F000, 0x1FFFF))
N_SCRIPTS = len(SCRIPTS) + 2


def _script_table() -> np.ndarray:
    """The script of a character by its first two bytes in UTF-8: 0 for none, the last number for any not listed."""
    table = np.zeros((256, 256), np.uint8)
    table[0xC2:0xF5] = N_SCRIPTS - 1
    for number, ranges in enumerate([SYMBOLS, *SCRIPTS.values()]):
        for first, last in ranges:
            for point in range(first, last + 1, 1 if last < 0x80 else 64):
                lead = chr(point).encode()
                table[lead[0], lead[1] if len(lead) > 2 else slice(None)] = number
    return table.ravel()


_SCRIPT = _script_table()


def _grams(part: Slice) -> np.ndarray:
    """For every byte the bucket of the three bytes that end there; white space counts as one kind of byte."""
    data = LOWER[part.data].astype(np.uint32)
    data[data <= 0x20] = 0x20
    data[(data >= ord("0")) & (data <= ord("9"))] = ord("0")
    three = np.full(len(data), 0x20, np.uint32)
    three[2:] = data[:-2]
    two = np.full(len(data), 0x20, np.uint32)
    two[1:] = data[:-1]
    mixed = (three * np.uint32(0x9E3779B1)) ^ (two * np.uint32(0x85EBCA77)) ^ (data * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _scripts(part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The script of each word's first letter, 0 if it has none."""
    pairs = part.data.astype(np.uint16) << np.uint16(8)
    pairs[:-1] |= part.data[1:]
    script = _SCRIPT[pairs]
    at = np.flatnonzero(script)
    if not len(at):
        return np.zeros(len(starts), np.int64)
    first = np.minimum(np.searchsorted(at, starts), len(at) - 1)
    return np.where((at[first] >= starts) & (at[first] < ends), script[at[first]], 0)


class LanguageModel:
    """Log probabilities of n-grams by language, and the scripts each language is written in."""

    def __init__(self, langs: list[str], grams: np.ndarray, scripts: np.ndarray, penalty: float = 12.0):
        self.langs = langs
        self.penalty = penalty
        smooth = grams + 0.5
        table = np.log(smooth / smooth.sum(1, keepdims=True))
        self.table = (table - table.mean(0)).T.astype(np.float32)
        share = scripts / np.maximum(scripts[:, 1:].sum(1, keepdims=True), 1)
        barred = share < 0.01
        barred[:, 0] = False
        barred[:, barred.all(0)] = False  # a script that no language was learned in rules out none
        self.barred = (barred * -100.0).T.astype(np.float32)

    def label(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's language, its bytes if it has letters, and the words of each text."""
        found = words(part)
        script = _scripts(part, found.starts, found.ends)
        grams = _grams(part)
        behind = np.minimum(found.ends + 1, len(grams))
        scores = np.empty((len(script), len(self.langs)), np.float32)
        for k in range(len(self.langs)):
            scores[:, k] = totals(self.table[grams, k], found.starts, behind)
        scores[script == 0] = 0
        scores += self.barred[script]
        best = self._viterbi(scores, found.bounds)
        size = np.where(script > 0, found.ends - found.starts, 0)
        return best, size, found.bounds

    def _viterbi(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best language of every word; all texts advance one word at a time together, longest first."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts, counts = bounds[:-1][order], np.diff(bounds)[order]
        active = (len(counts) - np.searchsorted(counts[::-1], np.arange(counts.max(initial=0)), "right")).tolist()
        best = np.zeros(len(scores), np.int64)
        stays = np.zeros(scores.shape, bool)  # whether the best way to a label comes from the same label
        top = np.zeros(len(scores), np.int64)
        value = np.zeros((len(counts), scores.shape[1]), np.float32)
        rows = np.arange(len(counts))
        for k, n in enumerate(active):
            at = starts[:n] + k
            if k:
                value = value[:n]
                top[at - 1] = lead = value.argmax(1)
                change = value[rows[:n], lead][:, None] - np.float32(self.penalty)
                stays[at] = value >= change
                value = np.maximum(value, change)
                value -= value.max(1, keepdims=True)
            value = value[:n] + scores[at]
            ended = active[k + 1] if k + 1 < len(active) else 0
            best[at[ended:]] = value[ended:].argmax(1)
        for k in range(len(active) - 1, 0, -1):
            at = starts[: active[k]] + k
            now = best[at]
            best[at - 1] = np.where(stays[at, now], now, top[at - 1])
        return best


def train_language_model(docs: DataFrame, sample: int = 8000) -> LanguageModel:
    """Count n-grams by ``lang`` over at most ``sample`` documents, taken by a hash of the id.

    Rows without a language are left out.
    """
    chosen = (
        docs.select("doc_id", F.col("lang").cast("string"))
        .where("lang is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for part in slices(batch.column(1)):
                found, grams = words(part), _grams(part)
                script = _scripts(part, found.starts, found.ends)
                own = langs[part.first : part.first + len(part)]
                for lang in set(own):
                    docs_in = own == lang
                    seen = sums.setdefault(lang, np.zeros(N_BUCKETS + N_SCRIPTS, np.int64))
                    seen[:N_BUCKETS] += np.bincount(grams[np.repeat(docs_in, np.diff(part.offsets))], minlength=N_BUCKETS)
                    seen[N_BUCKETS:] += np.bincount(script[np.repeat(docs_in, np.diff(found.bounds))], minlength=N_SCRIPTS)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "counts": [x.tobytes() for x in sums.values()]},
            schema=pa.schema([("lang", pa.string()), ("counts", pa.binary())]),
        )

    def add(key, table):
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
        return pa.table({"lang": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "lang string, counts binary"
    rows = texts.mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).orderBy("lang").collect()
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in rows]).reshape(len(rows), N_BUCKETS + N_SCRIPTS)
    return LanguageModel([r.lang for r in rows], counts[:, :N_BUCKETS], counts[:, N_BUCKETS:])


def _has_letter(part: Slice) -> np.ndarray:
    ascii_letter = np.zeros(256, bool)
    ascii_letter[ord("A") : ord("Z") + 1] = ascii_letter[ord("a") : ord("z") + 1] = True
    has = totals(ascii_letter[part.data], part.offsets[:-1], part.offsets[1:]) > 0
    for i in np.flatnonzero(~has & (np.diff(part.offsets) > 0)).tolist():
        text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8")
        has[i] = any(map(str.isalpha, text))
    return has


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every whole text, and its spans of one language each.

    ``lang_pred`` is the language of most of the text, by bytes of words with
    letters; ``score`` is its share.  A text that is null, empty or without a
    letter, or any text if the model knows no language, is ``und`` with score 0.
    Copies get equal results, and rows with equal or null ids are treated one by one.
    """
    names = pa.array([*model.langs, UNDETERMINED])

    def identify(batches):
        for batch in batches:
            for part in slices(batch.column(1), 4 * SLICE_BYTES):
                n, n_langs = len(part), len(model.langs)
                if n_langs:
                    best, size, bounds = model.label(part)
                else:
                    best, size, bounds = (np.zeros(0, np.int64),) * 2 + (np.zeros(n + 1, np.int64),)
                owner = np.repeat(np.arange(n), np.diff(bounds))
                shares = np.bincount(owner * max(n_langs, 1) + best, size, n * max(n_langs, 1)).reshape(n, -1)
                total = shares.sum(1)
                known = _has_letter(part) & bool(n_langs)
                lead = np.where(known, shares.argmax(1), n_langs)
                score = np.where(known, np.where(total > 0, shares.max(1) / np.maximum(total, 1), 1 / max(n_langs, 1)), 0)
                first = np.ones(len(best), bool)
                first[1:] = (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(first)
                spans = pa.StructArray.from_arrays(
                    [
                        names.take(pa.array(best[at])),
                        pa.array((at - bounds[owner[at]]).astype(np.int32)),
                        pa.array(np.diff(at, append=len(best)).astype(np.int32)),
                    ],
                    ["lang", "first_word", "n_words"],
                )
                span_bounds = pa.array(np.searchsorted(at, bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, n),
                        names.take(pa.array(lead)),
                        pa.array(score.astype(float)),
                        pa.ListArray.from_arrays(span_bounds, spans),
                    ],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(identify, SPANS_SCHEMA)
