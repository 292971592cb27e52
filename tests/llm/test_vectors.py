"""Vector codes and the prefix forest against brute force, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brooklet.llm import prefix_forest
from brooklet.llm.metric_tree import MetricTree, squared_distances
from brooklet.llm.prefix_forest import nearest_vectors
from brooklet.llm.vector_codes import codebooks_digest, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"
ODD = [None, [], [0.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def _vectors(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [x if x is None else float(x) for x in v], k and k % 3, "x") for k, v in rows], SCHEMA)


def test_metric_tree_equals_all_distances():
    draw = np.random.default_rng(1)
    for size, spread in ((1, 5), (30, 2), (256, 3), (256, 900), (40, 1 << 25)):
        points = draw.integers(-spread, spread, (size, 4))
        queries = np.vstack([draw.integers(-spread, spread, (300, 4)), points])
        index, squared = MetricTree(points).nearest(queries)
        exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(q, p)) for p in points] for q in queries]
        assert squared.tolist() == [min(row) for row in exact]
        assert index.tolist() == [row.index(min(row)) for row in exact]
        assert squared_distances(queries, points).tolist() == exact


def _codes_by_hand(rows, entries, rounds):
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in rows]
    parts = [[v[:2] for v in whole], [v[2:] for v in whole]]
    books = [part[:entries] for part in parts]
    pick = lambda p, book: min(range(len(book)), key=lambda k: (sum((a - b) ** 2 for a, b in zip(p, book[k])), k))
    for _ in range(rounds):
        for k, part in enumerate(parts):
            chosen = [pick(p, books[k]) for p in part]
            groups = [[p for p, c in zip(part, chosen) if c == e] for e in range(len(books[k]))]
            books[k] = [[sum(x) // len(g) for x in zip(*g)] if g else old for g, old in zip(groups, books[k])]
    codes = {}
    for (key, _), *two in zip(rows, *parts):
        chosen = [pick(p, b) for p, b in zip(two, books)]
        error = sum((x - y) ** 2 for p, b, c in zip(two, books, chosen) for x, y in zip(p, b[c]))
        codes[key] = ("".join(f"{c:02x}" for c in chosen), error)
    return codes, books


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(k, v) for k, v in enumerate(draw.normal(size=(150, 4)).round(1).tolist())]
    rows += [(k + 200, rows[0][1]) for k in range(60)]
    table = _vectors(spark, rows + [(900 + k, v) for k, v in enumerate(ODD)] + [(950, [1, 2])]).repartition(7)
    coded, books = compress_vectors(table, parts=2, entries=16, rounds=3)
    codes, expected = _codes_by_hand(rows, 16, 3)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert [b.tolist() for b in books] == expected
    assert codebooks_digest([np.array([[1, -2], [3, 4]])]) == codebooks_digest([np.array([[1, -2]]), np.array([[3, 4]])])


def test_codes_of_odd_tables(spark):
    none, books = compress_vectors(_vectors(spark, [(k, v) for k, v in enumerate(ODD)]))
    assert none.count() == 0 and books == [] and none.columns == ["vec_id", "label", "code", "error"]
    same, _ = compress_vectors(_vectors(spark, [(None, [1e30, 0, 0, -1e30])] * 3 + [(1, [0, 0, 0, 0])]))
    assert sorted((r.error, r.code) for r in same.collect()) == [(0, "00000000")] + [(0, "01000001")] * 3
    with pytest.raises(ValueError):
        compress_vectors(_vectors(spark, [(1, [1, 2, 3])]))


def _nearest_by_hand(rows, queries, count):
    cosine = lambda a, b: np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b))
    out = {}
    for q, v in queries:
        scored = sorted((-round(cosine(np.float64(v), np.float64(w)), 12), k) for k, w in rows if k != q)
        out[q] = [k for _, k in scored[:count]]
    return out


def _lists(found):
    out = {}
    for r in sorted(found.collect()):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_searched_whole(spark):
    draw = np.random.default_rng(3)
    rows = [(k, v) for k, v in enumerate(draw.integers(-2, 3, (120, 4)).tolist()) if any(v)]
    odd = [(500 + k, v) for k, v in enumerate(ODD)] + [(510, [0, 0, 0, 0]), (None, [1, 1, 1, 1]), (511, [1, 1])]
    table = _vectors(spark, rows + odd).withColumn("score", F.lit("clash"))
    found = _lists(nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id > 500")))
    assert found == _nearest_by_hand(rows, [r for r in rows if r[0] % 10 == 0], 5)
    assert _lists(nearest_vectors(table.limit(0), table)) == {} == _lists(nearest_vectors(table, table.limit(0)))
    assert _lists(nearest_vectors(table.where("vec_id in (1, 2)"), table.where("vec_id = 1"))) == {1: [2]}


def test_forest_finds_nine_of_ten_neighbours_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "BLOCK", 2500)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 24))
    vectors = (centres[draw.integers(0, 20, 6000)] + draw.normal(size=(6000, 24)) * 0.7).astype(np.float32)
    vectors[1000:3000] = vectors[1000]
    rows = list(enumerate(vectors.tolist()))
    found = _lists(nearest_vectors(_vectors(spark, rows), _vectors(spark, rows[::100])))
    expected = _nearest_by_hand(rows, rows[::100], 5)
    assert np.mean([len(set(found[q]) & set(near)) / 5 for q, near in expected.items()]) > 0.9
    assert found[1000] == [1001, 1002, 1003, 1004, 1005]
