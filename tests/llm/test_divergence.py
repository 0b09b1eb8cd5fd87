"""The comparison of sources against plain Python, on documents made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from logsift.llm import divergence


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("lam", "Été", "z", "中", "q") for b in "abcdefghijkl"]
    made = []
    for i in range(400):
        source = rng.choice("aaaabcde")
        text = rng.choice([" ", "1", "_", "\n"]).join(rng.choices(words, [1 + (j * ord(source)) % 7 for j in range(len(words))], k=rng.randint(0, 60)))
        made.append((i, text, rng.choice(["en", "en", "fr", None]), source))
    long = " ".join(rng.choices(words, k=50_000))
    return made + made[:5] + [(1, None, "en", "null text"), (None, "", "de", "x"), (2, "?", "de", "y"), (3, long, "en", None)]


def _expected(rows, min_docs, top):
    occurs, docs = {}, {}
    for _, text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        occurs.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang, sources in occurs.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, counts in sources.items():
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if counts[t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, x.decode(), -v, i) for i, (v, x) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_python(spark, rows, small, monkeypatch):
    if small:  # many batches of counts, chunks of terms and blocks of sources
        for name, value in (("HELD_TERMS", 20), ("TERM_CHUNK", 7), ("SOURCE_BLOCK", 2)):
            monkeypatch.setattr(divergence, name, value)
    df = spark.createDataFrame([(*r, 1, "t") for r in rows], "doc_id long, text string, lang string, source string, n long, term string")
    found = divergence.source_divergence(df.repartition(4), min_docs=10, top=6).collect()
    assert sorted((r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in found) == _expected(rows, 10, 6)


def test_skyband_keeps_rows_with_few_better_ones():
    rng = np.random.default_rng(0)
    n, lang_n, place = rng.integers(0, 30, 1500), rng.integers(0, 30, 1500), rng.permutation(1500)
    better = (n >= n[:, None]) & (lang_n <= lang_n[:, None]) & (place < place[:, None])
    assert sorted(divergence.skyband(n, lang_n, place, 5)) == np.flatnonzero(better.sum(axis=1) < 5).tolist()


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
