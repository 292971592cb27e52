"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from brooklet.llm.near_duplicates import estimate_similarity, near_duplicates, sketches

SCHEMA = "doc_id long, text string, node string"


def _shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def _expected(rows: list[tuple], n: int) -> dict[int, int]:
    sets = {r[0]: _shingles(r[1], n) for r in rows}
    group = {k: k for k in sets}
    links = []
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            links.append((a, b))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            changed |= group[a] != group[b]
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(1000, None, "x"), (1001, "", "x"), (1002, " \n ", "x"), (1003, "One", "x"), (1004, "one", "x"), (1005, "é" * 3, "x")]
    for base in range(6):
        text = rnd.choices(vocabulary, k=60)
        for copy in range(12):
            words = list(text)
            for _ in range(rnd.randint(0, 4)):
                words[rnd.randrange(60)] = rnd.choice(vocabulary)
            rows.append((base * 20 + copy, " ".join(words), "x"))
    for n in (2, 5):
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=n).collect()
        assert {r.doc_id: r.component_id for r in got} == _expected(rows, n)
        assert {r.doc_id: r.n_shingles for r in got} == {r[0]: len(_shingles(r[1], n)) for r in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_with_documents_just_outside(spark):
    """Copies drift from one text; some link only to each other, some to nothing."""
    rnd = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    text = rnd.choices(vocabulary, k=80)
    rows = []
    for k in range(260):
        words = list(text)
        for place in rnd.sample(range(80), rnd.choice([1, 2, 3, 4, 5, 8])):
            words[place] = rnd.choice(vocabulary)
        rows.append((2 * k, " ".join(words), "x"))
        if k % 10 == 0:
            words[rnd.randrange(80)] = "changed"
            rows.append((2 * k + 1, " ".join(words), "x"))
    expected = _expected(rows, 2)
    sizes = Counter(expected.values()).values()
    assert max(sizes) > 100 and 2 in sizes and 1 in sizes
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(5, "a b c", "x"), (5, "a b c", "x"), (5, "other words here", "x"), (None, "a b c", "x"), (None, "alone", "x")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("5", "5", True), ("5", "5", True), ("5", "5", True), ("None", "5", False), ("None", "None", True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_likelihood_follows_overlap():
    draw = np.random.default_rng(1).integers(0, 2**63, 1500, dtype=np.uint64)
    both = np.concatenate([draw[:1000], draw[100:1100]])
    a, b = sketches(both, np.array([0, 1000, 2000]))
    got = estimate_similarity(a[None], b[None], np.array([1000.0]), np.array([1000.0]))[0]
    assert abs(got - 900 / 1100) < 0.12
