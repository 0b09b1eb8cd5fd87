"""Vector links and vector codes against brute force, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from logsift.llm import vector_codes, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, copies long, `key` string, of int"


def _frame(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "k", 2) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    near = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) * rng.choice([0.02, 0.1, 0.2], (900, 1))
    alone = rng.normal(size=(500, 16))
    values = np.concatenate([near, alone, near[:60], np.repeat(near[:1], 200, axis=0)]).astype("f4").tolist()
    labels = rng.choice([0, 0, 0, 0, 1, 2], len(values)).tolist()
    made = [(i, v, k) for i, (v, k) in enumerate(zip(values, labels))]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] * 16, [1.0] * 15 + [None], [inf] * 16, [nan] * 16, [1.0], [1.0], [2.0] + [0.0] * 15]
    made += [(5000 + i, v, 7) for i, v in enumerate(odd)]
    made += [(6000 + i, values[i], None) for i in range(5)]
    return made + made[:3] + [(None, values[0], 0), (None, None, None)]


def _usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def _matrix(rows):
    size = max(len(v) for _, v, _ in rows)
    return np.array([v + [0.0] * (size - len(v)) for _, v, _ in rows])


def _expected_links(rows, least):
    good = [r for r in rows if _usable(r[1]) and any(r[1]) and r[2] is not None]
    units = _matrix(good)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found, seen = [(r[0], 0, r[0]) for r in rows if r not in good], set()
    for i in range(len(good)):
        reached, todo = {i}, [i]
        while todo and i not in seen:
            for j in np.flatnonzero(linked[todo.pop()]).tolist():
                if j not in reached:
                    reached.add(j)
                    todo.append(j)
        if i not in seen:
            ids = [good[j][0] for j in reached if good[j][0] is not None]
            found += [(good[j][0], int(linked[j].sum()), min(ids, default=None)) for j in reached]
            seen |= reached
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes", [64 << 20, 16 * 8 * 100])
def test_links_equal_those_of_all_pairs(spark, rows, block_bytes, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(vector_links, "TILE", 5000)
    found = vector_links.link_vectors(_frame(spark, rows), 0.98).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == _expected_links(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_every_close_pair_meets_in_one_cell():
    rng = np.random.default_rng(1)
    units = vector_links._units(rng.normal(size=(600, 6)))
    for reach in (0.2, 0.5):
        home, copied = vector_links.Cells(units[:20], reach)(units)
        for i, j in zip(*np.nonzero(np.triu(2 - 2 * units @ units.T <= reach**2, 1))):
            assert home[i] == home[j] or copied[i, home[j]] + copied[j, home[i]] == 1


def test_tree_finds_the_first_of_the_nearest_points():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 16, 200):
        points = rng.integers(-3, 4, (n, 3))
        queries = rng.integers(-5, 6, (500, 3))
        squares = ((queries[:, None] - points) ** 2).sum(axis=2)
        index, square = vector_codes.EntryTree(points).nearest(queries)
        assert (index == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_codes_equal_those_of_plain_arithmetic(spark, rows):
    rows = [r for r in rows if r[0] is not None]
    df = _frame(spark, rows)
    found = vector_codes.encode_vectors(df, vector_codes.train_codebooks(df, parts=4, entries=5, rounds=3)).collect()

    good = sorted((r for r in rows if _usable(r[1])), key=lambda r: (r[0], r[1]))
    whole = np.floor(_matrix(good) * 4096).astype(int).reshape(len(good), 4, -1)
    books = whole[:5].transpose(1, 0, 2).copy()
    for step in range(4):
        squares = np.stack([((whole[:, k, None] - books[k]) ** 2).sum(axis=2) for k in range(4)], axis=1)
        nearest = squares.argmin(axis=2)
        for k, e in np.ndindex(4, 5) if step < 3 else ():
            if (nearest[:, k] == e).any():
                books[k, e] = whole[nearest[:, k] == e, k].sum(axis=0) // (nearest[:, k] == e).sum()
    errors = squares.min(axis=2).sum(axis=1).tolist()
    by_label = {}
    for r, error in zip(good, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + error
    expected = [(r[0], bytes(map(int, c)).hex(), e, by_label[r[2]]) for r, c, e in zip(good, nearest, errors)]
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == sorted(expected)
    name = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found} == {name}


def test_empty_tables_and_tables_without_usable_vectors(spark):
    for rows, n in (([], 0), ([(1, None, 1), (2, None, None)], 2)):
        df = _frame(spark, rows)
        assert len(vector_links.link_vectors(df).collect()) == n
        assert vector_codes.encode_vectors(df, vector_codes.train_codebooks(df)).collect() == []
