"""Scores of the sequence models and of the search index against plain enumeration."""

import itertools
import math

import numpy as np

from logsift.llm.language import LanguageModel
from logsift.llm.line_quality import LineModel
from logsift.llm.packing import Bm25Index

COUNTS = [3, 1, 5, 0, 4]  # lines or words of each text
BOUNDS = np.concatenate(([0], np.cumsum(COUNTS)))


def test_line_marginals_equal_sums_over_all_labellings():
    draw = np.random.default_rng(5)
    model = LineModel(3)
    model.weights, model.steps = draw.normal(size=3), draw.normal(size=(2, 2))
    features = draw.normal(size=(BOUNDS[-1], 3))
    odds, found = features @ model.weights, model.good(features, BOUNDS)
    for a, b in zip(BOUNDS[:-1], BOUNDS[1:]):
        good, total = np.zeros(b - a), 0.0
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = math.exp(np.dot(labels, odds[a:b]) + sum(model.steps[x, y] for x, y in zip(labels, labels[1:])))
            good, total = good + weight * np.array(labels), total + weight
        np.testing.assert_allclose(found[a:b], good / total, atol=1e-9)


def test_word_languages_have_the_best_total_score():
    draw = np.random.default_rng(6)
    model = LanguageModel(["a", "b", "c"], np.ones((3, 4)), np.ones((3, 4)), penalty=1.5)
    for _ in range(20):
        scores = draw.normal(scale=2, size=(BOUNDS[-1], 3)).astype(np.float32)
        found = model._viterbi(scores, BOUNDS)
        for a, b in zip(BOUNDS[:-1], BOUNDS[1:]):

            def total(labels):
                changes = sum(x != y for x, y in zip(labels, labels[1:]))
                return sum(float(scores[a + k, x]) for k, x in enumerate(labels)) - 1.5 * changes

            best = max(map(total, itertools.product(range(3), repeat=b - a)))
            assert abs(total(found[a:b].tolist()) - best) < 1e-4


def test_index_scores_equal_the_formula():
    draw = np.random.default_rng(7)
    docs = [draw.zipf(1.5, draw.integers(0, 60)).clip(0, 300).astype("<u4") for _ in range(40)]
    docs.append(docs[3].copy())
    index, n, mean = Bm25Index(docs), len(docs), sum(map(len, docs)) / len(docs)
    df = {t: sum(t in d for d in map(set, map(np.ndarray.tolist, docs))) for t in set(np.concatenate(docs).tolist())}
    for seed in range(n):
        expected = np.zeros(n)
        for term in set(docs[seed].tolist()):
            if df[term] < 2:
                continue
            for i, doc in enumerate(docs):
                tf = int((doc == term).sum())
                idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
                expected[i] += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        np.testing.assert_allclose(index.scores(seed), expected, rtol=1e-4, atol=1e-4)
