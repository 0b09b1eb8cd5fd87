"""Corpus operators against brute force, on small documents made up for the tests."""

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logsift.llm import binpack, compression, decontaminate, jaccard, language, licenses, line_quality, notices, packing, suffixes
from logsift.llm.text import slices
from logsift.llm.token_counts import TokenLedger, count_changes, deletes, inserts, revisions
from logsift.llm.tokens import BpeTokenizer

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "river stone light under seven window paper green motion silent harbor engine copper garden Éclair voilà".split()


def _prose(rng, n):
    text = " ".join(rng.choice(WORDS) + rng.choice(["", "a", "en", "ly", "s"]) + rng.choice(WORDS)[:3] for _ in range(n))
    return re.sub(r"(\w+ \w+ \w+ \w+ \w+ \w+ \w+) ", r"\1.\n", text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [_prose(rng, rng.randint(1, 300)) for _ in range(40)]
    near = []
    for text in base[:15]:
        words = text.split(" ")
        for k in range(2):
            words[rng.randrange(len(words))] = f"changed{k}"
        near.append(" ".join(words))
    odd = [None, "", " \n\t ", "a", "one two", "one two", base[3], base[3], base[0] + "\n" + base[1], "x y " * 300, "é" * 400]
    return [(i, t, "en", "s") for i, t in enumerate(base + near + odd)] + [(None, base[2], None, None), (None, None, None, None), (7, base[7], "de", "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column of the input may have any name, also one that an operator uses itself.
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 spans", "'k' text_key", "2 hash").repartition(3, "doc_id")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_batched_token_ids_equal_those_of_single_texts(rank_file, rows):
    from tokenizers import Tokenizer

    single = Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    texts = [r[1] for r in rows] + ["a  b", " x", "don't 's <|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|", "a　 b", "1 !? é"]
    part = next(slices(pa.array(texts)))
    ids, offsets = BpeTokenizer(rank_file).encode(part)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == single.encode(text or "", add_special_tokens=False).ids


def test_similar_packing_places_every_id_once(docs, rows, rank_file):
    encode = BpeTokenizer(rank_file).encoding.encode_ordinary
    pieces = packing.pack_similar(docs, rank_file, window=64).collect()
    by_window = {}
    for p in pieces:
        by_window.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in by_window.values():
        assert [a for a, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]]
    assert sum(sum(n for _, n in x) < 64 for x in by_window.values()) <= 1
    ids = [*encode(rows[5][1]), 1]
    own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == 5)
    assert sum(n for _, n, _ in own) == len(ids)
    assert all(zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()) == c for a, n, c in own)
    assert len({p.doc_id for p in pieces}) == len({r[0] for r in rows})


def test_similar_documents_share_a_shard(spark, rank_file, monkeypatch):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    topics = [["".join(rng.choices(letters, k=6)) for _ in range(40)] for _ in range(60)]
    texts = [(k * 10 + i, " ".join(rng.choices(topics[k], k=80))) for k in range(60) for i in range(10)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(packing, "SHARD_BYTES", 1 << 14)
    shards = {}
    for p in packing.pack_similar(docs, rank_file, window=512).collect():
        shards.setdefault(p.doc_id // 10, []).append(p.sequence_id >> 32)
    assert len({x for own in shards.values() for x in own}) > 15
    together = [Counter(x).most_common(1)[0][1] / len(x) for x in shards.values()]
    assert np.mean(together) > 0.7


def test_all_terms_of_a_seed_count_and_the_search_goes_on():
    # Document 1 shares the 12 rarest ids with document 0, document 2 has 60 of its usual ones.
    rare, usual = np.arange(12), np.arange(100, 160)
    others = [np.concatenate((usual[k::4], np.arange(200 + 20 * k, 220 + 20 * k))) for k in range(4)]
    docs = [np.concatenate((rare, usual)), np.concatenate((rare, np.arange(400, 460))), usual, *others]
    assert packing.Bm25Index(docs).scores(0)[1:].argmax() == 1
    wide = packing.Bm25Index(docs).scores(0)
    assert wide[2] > 0 and (wide[3:] > 0).all()
    # Nothing is like document 0; the one like document 1 comes next to it all the same.
    docs = [np.array([1]), np.array([2, 3]), np.array([4, 5]), np.array([6, 7]), np.array([2, 3])]
    assert [p[0] for p in packing.fill_windows(docs, 100)] == [0, 1, 4, 2, 3]


def test_best_fit_windows_give_back_every_text(docs, rows, rank_file):
    decode = BpeTokenizer(rank_file).encoding.decode
    texts = {}
    for w in binpack.pack_windows(docs, rank_file, window=64).collect():
        for doc, start, a, b in zip(w.doc_ids, w.starts, w.cu_seqlens, w.cu_seqlens[1:]):
            assert w.position_ids[a:b] == list(range(b - a))
            texts.setdefault(doc, []).append((start, w.input_ids[a:b]))
    for doc, text, *_ in rows:
        if doc not in (None, 7):
            assert decode(sum((x for _, x in sorted(texts[doc])), [])[:-1]) == (text or "")


def test_capacity_search_finds_the_tightest_window():
    rng = random.Random(1)
    tree, free = binpack.CapacityTree(50), []
    for number in range(500):
        if rng.random() < 0.5:
            free.append(rng.randint(1, 50))
            tree.add(free[-1], number)
        else:
            length = rng.randint(1, 50)
            best = min((c for c in free if c >= length), default=None)
            found = tree.take(length)
            assert (found and found[0]) == best
            if best:
                free.remove(best)


def test_similarity_components_equal_those_of_all_pairs(docs, rows, monkeypatch):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                a, b = label[i], label[j]
                label = [b if k == a else k for k in label]
    least = [min((rows[j][0] for j, k in enumerate(label) if k == own and rows[j][0] is not None), default=None) for own in label]
    expected = Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, least))
    assert Counter(map(tuple, jaccard.similar_components(docs).collect())) == expected
    monkeypatch.setattr(jaccard, "GROUP_SETS", 2)
    assert Counter(map(tuple, jaccard.similar_components(docs).collect())) == expected


def test_links_within_a_group_equal_those_of_all_pairs():
    rng = np.random.default_rng(7)
    sets = sorted((np.unique(rng.integers(0, 60, rng.integers(5, 90))).astype(np.uint64) for _ in range(80)), key=len)
    sizes = np.array([len(x) for x in sets])
    index = jaccard.SizeOrderedIndex(sets, sizes)
    for i, x in enumerate(sets):
        linked = [j for j in range(i + 1, 80) if 100 * len(np.intersect1d(x, sets[j])) >= 75 * len(np.union1d(x, sets[j]))]
        assert index.linked(i, 75).tolist() == linked


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 6])
def test_repeated_strings_equal_those_of_all_positions(spark, docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    if crowd == 6:  # many texts with one passage and few other words
        rng = random.Random(9)
        passage = _prose(rng, 40)
        rows = rows + [(100 + i, f"{' '.join(rng.choices(WORDS, k=30))} {passage} {' '.join(rng.choices(WORDS, k=30))}", "en", "s") for i in range(60)]
        docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    expected = Counter()
    for (doc, *_), x in zip(rows, data):
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(x, np.uint8)[~gone].tobytes()
        expected[doc, len(x), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept] += 1
    found = suffixes.remove_repeats(docs).select("doc.doc_id", "rest.*").collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_one_row_of_repeated_documents_stays_in_the_corpus(spark, tmp_path):
    rng = random.Random(8)
    a, b, c, d, e = (_prose(rng, 60) for _ in range(5))
    # Made-up deliveries: a row sent twice, copies without an id, and two texts under one id of which one has a copy.
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (3, d), (2, d), (None, e), (5, e), (None, None)]
    spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA).selectExpr("*", "length(text) n_chars").write.parquet(f"{tmp_path}/in")
    docs = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{tmp_path}/in"), "")
    docs.write.parquet(f"{tmp_path}/out")
    left = corpus_pipeline.cut_repeated_strings(spark, spark.read.parquet(f"{tmp_path}/out"), "").collect()
    assert Counter((r.doc_id, r.text) for r in left if r.text) == Counter([(1, a), (None, b), (3, c), (2, d), (5, e)])


def test_suffixes_come_in_order():
    rng = random.Random(2)
    for _ in range(200):
        data = bytes(rng.choice(b"aab") for _ in range(rng.randint(1, 50)))
        wanted = np.array([rng.random() < 0.7 for _ in data])
        order = suffixes.suffix_order(np.frombuffer(data, np.uint8), wanted, 8)
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        heads = [data[i : i + 8] for i in order]
        assert heads == sorted(heads)
        shared = suffixes.common_prefixes(np.frombuffer(data, np.uint8), order, 8)
        assert all(len(os.path.commonprefix([a, b])) == n for a, b, n in zip(heads, heads[1:], shared[1:]))


def test_questions_with_other_values_are_found(spark):
    question = "A farmer sells 12 crates of apples to his neighbour Alice for 30 dollars and then gives Alice two more crates for free"
    other = question.replace("12", "45").replace("Alice", "Robert").replace("30 dollars", "99 euros")
    mixed = question.replace("Alice for", "Robert for")  # one name became two
    texts = [question, f"Some words before. {other} and after.", mixed, "A farmer sells apples.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.exact) for r in decontaminate.find_leaks(docs, items, 0.9).collect()}
    assert found == {(0, 1, True), (1, 1, False)}


def test_short_items_lists_and_single_changes_are_found(spark):
    cities = "Lima Oslo Cairo Quito Paris Hanoi Tunis Minsk Dhaka Accra"
    question = (
        "When the train leaves the station Alice counts the wagons and tells Alice that every wagon of the long train "
        "carries coal from the old mine to the harbour where ships wait for it"
    )
    texts = [
        f"Before it. {cities}, and after.",  # word for word
        f"One name of two changed: {question.replace('tells Alice', 'tells Robert')}",
        "They asked: who wrote this old book? Nobody knew.",
        "They asked: who wrote this book? Nobody knew.",
        cities.replace("Cairo", "Delhi").replace("Hanoi", "Milan"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, cities), (2, question), (3, "Who wrote this old book?"), (4, "They asked")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 1), (1, 2), (2, 3)}


def test_a_language_in_each_script_is_learned(spark):
    rng = random.Random(7)
    alphabets = {"en": "abcdefghijklmn", "ru": "абвгдежзиклмн", "ka": "აბგდევზთიკლმნ", "am": "ሀለሐመሠረሰሸቀበተ", "km": "កខគឃងចឆជឈញដ", "my": "ကခဂဃငစဆဇဈည", "hy": "աբգդեզէըթժ", "hi": "अआइईउऊकखगघ", "ta": "அஆஇஈகஙசஞட", "ja": "あいうえおかきくけこ", "chr": "ꭰꭱꭲꭳꭴꭵꭶꭷ"}
    rows = []
    for lang, letters in alphabets.items():
        for _ in range(30):
            rows.append((len(rows), " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(30)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 3 > 0"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert all(found[i][0] == lang and found[i][1] > 0.9 for i, _, lang in rows)


def test_a_commit_that_broke_off_can_be_repeated(spark, rank_file, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    deltas = count_changes(inserts(spark.createDataFrame([(1, "some text", "en", "s")], SCHEMA)), rank_file, "t")
    for step in ("_move", "_commit_path"):
        with monkeypatch.context() as broken:
            broken.setattr(ledger, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                ledger.commit("a", deltas)
        assert ledger.totals().count() == 0
    assert ledger.commit("a", deltas) and not ledger.commit("a", deltas)
    with pytest.raises(Exception):
        ledger._move(ledger._commit_path("a"), ledger._commit_path("a"))
    assert [r.n_docs for r in ledger.totals().collect()] == [1]


def test_counts_of_the_text_rules(docs, rows):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines) for r in compression.compression_rules(docs).collect())
    expected = Counter()
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[doc, len(words), sum(map(len, words)), len(lines) - len(set(lines))] += 1
    assert found == expected


def test_noise_is_rejected_and_prose_kept():
    # Noise made up for the test: random bytes as base64 and hex, and random letters.
    rng = random.Random(4)
    sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(f"{sample}/documents.parquet").join(pq.read_table(f"{sample}/labels.parquet"), "doc_id", join_type="inner")
    prose = [t for t, q in zip(table["text"].to_pylist(), table["quality"].to_pylist()) if t and q == 1]
    noise = [base64.b64encode(rng.randbytes(n)).decode()[:n] for n in (200, 1000, 4096, 20000)]
    noise += [rng.randbytes(n).hex() for n in (2500, 10000)]
    noise += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (3000, 20000)]
    long = "\n".join(prose)[:134000]
    noise.append(long + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=120000)))

    def good(texts):
        return [x for part in slices(pa.array(texts)) for x in compression._ratios(part, 3)[2].tolist()]

    assert not any(good(noise))
    assert all(good([*prose, long]))


def test_notices_are_found_with_a_changed_word(spark):
    texts = ["Intro.\nReleased under the MIT License.\nEnd", "This work is now licensed under the GNU General Public License, version 3.", "The MIT campus", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {k: r.license for k, r in found.items()} == {0: "MIT", 1: "GPL-3.0"}
    assert texts[0][found[0].start : found[0].stop] == "Released under the MIT License"


def test_versions_and_variants_of_licences_are_told_apart(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License, or any later version."
    )
    bsd = dict(notices.NOTICES)["BSD-2-Clause"].replace("met: Redis", "met:\n1. Redis").replace("disclaimer. Redis", "disclaimer.\n2. Redis")
    named = [
        ("GPL-2.0", gnu.format("General", 2)),
        ("GPL-3.0", gnu.format("General", 3)),
        ("LGPL-2.1", gnu.format("Lesser General", 2.1)),
        ("LGPL-3.0", gnu.format("Lesser General", 3)),
        ("AGPL-3.0", gnu.format("Affero General", 3)),
        (None, gnu.format("General", 4)),
        ("BSD-2-Clause", bsd),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        *notices.NOTICES,
    ]
    docs = spark.createDataFrame([(i, f"Read me.\n{text}\nThe end.") for i, (_, text) in enumerate(named)], "doc_id long, text string")
    found = {}
    for r in licenses.scan_licenses(docs).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert [found.get(i, [None]) for i in range(len(named))] == [[name] for name, _ in named]


def test_line_model_and_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    good = [_prose(rng, 60) for _ in range(60)]
    bad = ["\n".join("BUY!!! NOW!!! $$$ " * 5 for _ in range(4)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None])), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) quality").where("doc_id % 2 = 0 and doc_id < 120")
    scores = line_quality.score_quality(docs, line_quality.train_line_model(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id < 60) for r in scores if r.doc_id < 120) and len(scores) == 121
    texts = ["the house and the garden are there"] * 5 + ["das haus und der garten sind dort"] * 5 + ["123 !", None]
    langs = spark.createDataFrame([(i, t, "en" if i < 5 else "de" if i < 10 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(langs, language.train_language_model(langs)).collect()}
    assert [found[i].lang_pred for i in (0, 5, 10, 11)] == ["en", "de", "und", "und"]


def test_ledger_counts_each_batch_once(spark, rank_file, tmp_path):
    docs = spark.createDataFrame([(1, "a b c", "en", "s"), (2, "d e", None, "s"), (3, None, "en", "s")], SCHEMA)
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    first = count_changes(inserts(docs), rank_file, "t")
    assert ledger.commit("1", first) and not ledger.commit("1", first)
    old = docs.where("doc_id = 1")
    ledger.commit("2", count_changes(revisions(old, old.selectExpr("doc_id", "'a b c d' text", "lang", "source")), rank_file, "t"))
    ledger.commit("3", count_changes(deletes(docs.where("doc_id = 2")), rank_file, "t"))
    assert [tuple(r) for r in ledger.totals().collect()] == [("s", "en", "t", 2, 4)]


def test_empty_tables(spark, docs, rank_file):
    none = docs.where("false")
    assert jaccard.similar_components(none).count() == 0
    assert suffixes.remove_repeats(none).count() == 0
    assert packing.pack_similar(none, rank_file).count() == 0
    assert decontaminate.find_leaks(none, none.selectExpr("doc_id item_id", "text")).count() == 0
