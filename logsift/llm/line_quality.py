"""Document quality from a conditional random field over lines.

A linear-chain model labels each line good or bad from its own features and
those of the lines around it; the labels of neighbouring lines influence each
other.  A document's score is the probability of "good" over its lines, weighted
by their lengths.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.text import SHINGLE, Slice, lines, repeats, slices, totals, windows, word_hashes, words

SCORES_SCHEMA = "doc_id long, score double, predicted int, n_lines long, n_bad_lines long"

_KINDS = np.zeros((7, 256), bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("a") : ord("z") + 1] = True
_KINDS[2, ord("0") : ord("9") + 1] = True
_KINDS[3, 0x80:] = True
_KINDS[4, list(b".,;:?'\"()-")] = True
_KINDS[5, list(b"!|#*$%&<>=_~^{}[]\\/@+")] = True
_KINDS[6, [0x20, 0x09, 0x0D]] = True
_CLOSES = np.zeros(256, bool)
_CLOSES[list(b'.!?"')] = True

N_OWN = 14


def line_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of the slice, and the first line of each text.

    A line's row holds a constant, its own features, and the means of the line
    before and the line behind it, which are 0 at the ends of a text.
    """
    rows, found = lines(part), words(part)
    n, size = len(rows.starts), rows.ends - rows.starts
    per_byte = 1 / np.maximum(size, 1)
    own = np.zeros((n, N_OWN), np.float32)
    for k, kind in enumerate(_KINDS):
        own[:, k] = totals(kind[part.data], rows.starts, rows.ends) * per_byte

    first, last = np.searchsorted(found.starts, rows.starts), np.searchsorted(found.starts, rows.ends)
    per_word = 1 / np.maximum(last - first, 1)
    hashes = word_hashes(part, found)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    runs = np.zeros(len(hashes), bool)
    twice = repeats(windows(hashes, SHINGLE), np.repeat(np.arange(n), last - first)[: max(0, len(hashes) - SHINGLE + 1)])
    runs[: len(twice[1])] = twice[1]
    owner = np.repeat(np.arange(len(part)), np.diff(rows.bounds))
    own[:, 7] = totals(again, first, last) * per_word
    own[:, 8] = totals(runs, first, last) * per_word
    own[:, 9] = np.minimum(size * per_word, 40) / 10
    own[:, 10] = np.log1p(size) / 5
    own[:, 11] = repeats(word_hashes(part, rows), owner)[1]
    own[:, 12] = _CLOSES[part.data[np.maximum(rows.ends - 1, 0)]] if len(part.data) else 0
    own[:, 13] = size == 0

    near = np.zeros((n, 2 * N_OWN), np.float32)
    inner = np.ones(n, bool)
    inner[rows.bounds[:-1]] = False
    near[1:, :N_OWN] = own[:-1] * inner[1:, None]
    near[:-1, N_OWN:] = own[1:] * inner[1:, None]
    return np.hstack([np.ones((n, 1), np.float32), own, near]), np.maximum(size, 1), rows.bounds


class LineModel:
    """Two-label chain: ``weights`` score a line as good, ``steps[i, j]`` a step from label i to j."""

    def __init__(self, n_features: int = 1 + 3 * N_OWN):
        self.weights = np.zeros(n_features)
        self.steps = np.zeros((2, 2))

    def _messages(self, odds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of "good" by the lines up to each one, and by those behind it.

        All texts advance one line at a time together, longest first.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts, counts = bounds[:-1][order], np.diff(bounds)[order]
        active = len(counts) - np.searchsorted(counts[::-1], np.arange(counts.max(initial=0)), "right")
        before, behind = np.zeros(len(odds)), np.zeros(len(odds))
        (s00, s01), (s10, s11) = self.steps
        for k, n in enumerate(active.tolist()):
            at = starts[:n] + k
            if k:
                x = before[at - 1]
                before[at] = np.logaddexp(x + s11, s01) - np.logaddexp(x + s10, s00)
            before[at] += odds[at]
        lasts = starts + counts - 1
        for k, n in enumerate(active.tolist()):
            if k:
                at = lasts[:n] - k
                x = behind[at + 1] + odds[at + 1]
                behind[at] = np.logaddexp(x + s11, s10) - np.logaddexp(x + s01, s00)
        return before, behind

    def good(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each line is good, given all lines of its text."""
        before, behind = self._messages(features @ self.weights, bounds)
        return 1 / (1 + np.exp(-np.clip(before + behind, -50, 50)))

    def fit(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 150, decay: float = 1e-3):
        """Maximise the likelihood of texts whose lines all have their text's label.

        Every text counts alike, whatever its number of lines.
        """
        counts = np.diff(bounds)
        line_label = np.repeat(labels, counts).astype(float)
        share = np.repeat(1 / counts, counts) / len(counts)
        follows = np.ones(len(features), bool)
        follows[bounds[:-1]] = False
        at = np.flatnonzero(follows)
        first = second = np.zeros(len(self.weights) + 4)
        for step in range(1, rounds + 1):
            odds = features @ self.weights
            before, behind = self._messages(odds, bounds)
            good = 1 / (1 + np.exp(-np.clip(before + behind, -50, 50)))
            pairs = np.zeros((len(at), 4))
            x, y = before[at - 1], odds[at] + behind[at]
            pairs[:, 1], pairs[:, 2], pairs[:, 3] = y, x, x + y
            pairs += self.steps.ravel()
            pairs = np.exp(pairs - pairs.max(1, keepdims=True))
            pairs /= pairs.sum(1, keepdims=True)
            seen = np.zeros_like(pairs)
            seen[np.arange(len(at)), (3 * line_label[at]).astype(int)] = 1
            slope = np.concatenate([((line_label - good) * share) @ features, share[at] @ (seen - pairs)])
            slope -= decay * np.concatenate([self.weights, self.steps.ravel()])
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            change = 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + change[:-4]
            self.steps = self.steps + change[-4:].reshape(2, 2)
        return self


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> LineModel:
    """Fit the chain on at most ``sample`` labelled documents, half of them of either label.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  The sample is
    taken by a hash of the id; rows without a label are left out.
    """
    rank = F.xxhash64("doc_id")
    halves = [
        labels.where(F.col("quality") == k).select("doc_id", F.lit(k).alias("quality")).orderBy(rank, "doc_id").limit(sample // 2)
        for k in (0, 1)
    ]
    chosen = halves[0].unionByName(halves[1])

    def features(batches):
        for batch in batches:
            quality = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                rows, _, bounds = line_features(part)
                cells = pa.array(rows.ravel())
                ends = pa.array((bounds * rows.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quality[part.first : part.first + len(part)]), pa.ListArray.from_arrays(ends, cells)],
                    ["quality", "rows"],
                )

    found = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = found.select("text", "quality").mapInArrow(features, "quality int, rows array<float>").toArrow()
    model = LineModel()
    if rows.num_rows:
        cells = rows["rows"].combine_chunks()
        width = len(model.weights)
        matrix = cells.flatten().to_numpy().reshape(-1, width)
        bounds = np.concatenate(([0], np.cumsum(cells.value_lengths().to_numpy() // width)))
        model.fit(matrix.astype(float), bounds, rows["quality"].to_numpy())
    return model


def _mean_good(part: Slice, model: LineModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's share of good lines by length, each line's probability to be good, and the lines of each text."""
    rows, size, bounds = line_features(part)
    good = model.good(rows.astype(float), bounds)
    mean = totals(good * size, bounds[:-1], bounds[1:]) / totals(size, bounds[:-1], bounds[1:])
    return np.clip(mean, 0, 1), good, bounds


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Score every whole text between 0 (bad) and 1 (good); ``predicted`` is 1 from 0.5 on.

    A null or empty text is one empty line and scored as such.  Copies get equal
    scores, and rows with equal or null ids are scored one by one.
    """

    def score(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                mean, good, bounds = _mean_good(part, model)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array(mean),
                        pa.array((mean >= 0.5).astype(np.int32)),
                        pa.array(np.diff(bounds)),
                        pa.array(totals(good < 0.5, bounds[:-1], bounds[1:])),
                    ],
                    ["doc_id", "score", "predicted", "n_lines", "n_bad_lines"],
                )

    return docs.selectExpr("cast(doc_id as long)", "cast(text as string)").mapInArrow(score, SCORES_SCHEMA)


def quality_of(text: Column, model: LineModel) -> Column:
    """The score of ``score_quality`` as a column, to filter rows in place."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [_mean_good(part, model)[0] for part in slices(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text.cast("string"))
