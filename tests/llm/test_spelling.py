"""Spelling groups against brute force. All words are made up."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import pytest

from brooklet.llm import spelling
from brooklet.llm.acceptors import Acceptor, one_edit_apart


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_acceptor_shares_endings_and_finds_edits():
    words = sorted({"", "a", "aa", "aaa", "lesen", "lasen", "lesene", "reise", "reisen", "rasen", "é"})
    acceptor = Acceptor(words)
    assert len(acceptor.final) < sum(map(len, words)) // 2
    assert one_edit_apart(acceptor, acceptor) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if len(a) <= len(b) and _near(a, b)}
    long = ["x" * 50_000, "x" * 49_999 + "y"]
    assert one_edit_apart(Acceptor(long), Acceptor(long)) == {(0, 1), (1, 0)}


@pytest.mark.parametrize("part_words", [2, 1000])
def test_groups_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rnd = random.Random(part_words)
    words = {"".join(rnd.choices("abé", k=rnd.randint(1, 5))): rnd.randint(1, 50) for _ in range(150)}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected and len(got) == len(words)
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    monkeypatch.setattr(spelling, "LONG_TEXT", 20)
    texts = [None, "", "... 12", "Tischler tischler TISCHLER", "ÉTUDE étude ÉTude", "vier four vier", "l" * 100_000 + " langes", "langes Langes2langes"]
    rows = [(k, t, None) for k, t in enumerate(texts * 3)] + [(None, "Tischler", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        "tischler": 10, "étude": 3, "Étude": 6, "l" * 100_000: 3, "langes": 12,
    }
    counts = Counter()
    for key, text, _ in rows:
        for word in ("tischler",) * (text or "").lower().count("tischler"):
            h = crc32(f"{'' if key is None else key}:{word}".encode())
            counts[word[: h % 8] + word[h % 8 + 1 :] if h % 2 == 0 else word] += 1
    got = {r.word: r.n for r in spelling.count_words(docs, 2).where("word like 't%ler'").collect()}
    assert got == {w: n for w, n in counts.items() if n >= 3 and w[0] == "t" and w[-3:] == "ler"}
    assert spelling.count_words(docs.limit(0)).count() == 0
