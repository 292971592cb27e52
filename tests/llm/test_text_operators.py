"""The other corpus operators on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brooklet.llm import exact_substrings, language_id, language_model, toxicity
from brooklet.llm.chat_format import ChatTemplate, format_conversations, read_conversations
from brooklet.llm.decontamination import find_leaks, phrases_of, positional_index, proximity_matches, rarest_terms, tokenized
from brooklet.llm.exact_substrings import remove_repeats
from brooklet.llm.mixing import mix_sources, plan_mix
from brooklet.llm.quality_rules import apply_rules
from brooklet.llm.recurrent import RecurrentModel
from brooklet.llm.sharding import assign_shards, claimed_slots, shard_names
from brooklet.llm.suffixes import sort_suffixes

DOCS = "doc_id long, text string, lang string, source string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows], DOCS)


def test_suffixes_sort_like_bytes():
    draw = np.random.default_rng(1)
    for _ in range(60):
        data = np.tile(draw.integers(60, 62, int(draw.integers(1, 300))).astype(np.uint8), 2)
        starts = draw.permutation(len(data))
        groups = draw.integers(0, 3, len(starts))
        order, same = sort_suffixes(data, starts, groups, 40)
        keys = [(int(groups[k]), data[starts[k] : starts[k] + 40].tobytes().ljust(40, b"\0")) for k in order]
        assert keys == sorted(keys)
        assert same.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:])]


def test_repeats_are_removed_everywhere(spark):
    rnd = random.Random(2)
    text = lambda n: "".join(rnd.choices("abcdé ", k=n))
    shared = text(260)
    rows = [(1, text(300) + shared + text(50)), (2, shared), (3, text(40) + shared[:230] + text(400)), (4, None), (5, ""),
            (6, text(199)), (7, "z" * 600), (8, text(150) * 3), (None, text(900))]
    raws = [(r[1] or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for raw in raws:
        for k in range(len(raw) - 199):
            seen[raw[k : k + 200]] = seen.get(raw[k : k + 200], 0) + 1
    expected = []
    for row, raw in zip(rows, raws):
        hit = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 199):
            if seen[raw[k : k + 200]] > 1:
                hit[k : k + 200] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~hit])
        expected.append((str(row[0]), len(raw), int(hit.sum()), int((np.diff(np.r_[0, hit.astype(int)]) == 1).sum()), kept))
    got = remove_repeats(_docs(spark, rows)).collect()
    assert sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in got) == sorted(expected)
    assert remove_repeats(_docs(spark, [])).count() == 0


def test_common_line_is_not_sorted_in_one_task(spark, monkeypatch):
    sort = exact_substrings._sort_contexts

    def small_groups_only(batches):
        held = list(batches)
        anchors = np.concatenate([np.zeros(0, np.int64), *[b.column(0).to_numpy() for b in held]])
        assert not len(anchors) or np.unique(anchors, return_counts=True)[1].max() <= 1000
        yield from sort(iter(held))

    monkeypatch.setattr(exact_substrings, "_sort_contexts", small_groups_only)
    rnd = random.Random(3)
    text = lambda n: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    line, after = text(190), text(20)
    rows = [(k, text(200) + line + text(200)) for k in range(1500)]
    rows += [(k, text(200) + end + line + after + end + text(200)) for k, end in ((2000, "X"), (2001, "Y"))]
    got = {r.doc_id: r.n_removed for r in remove_repeats(_docs(spark, rows)).collect()}
    assert {k: n for k, n in got.items() if n} == {2000: 210, 2001: 210} and len(got) == 1502


def test_repeated_strings_are_found_without_a_join(spark):
    rows = [(1, 10, 0, 7), (1, 11, 3, 7), (1, 12, 4, 8), (2, 13, 0, 7), (2, 14, 0, 9), (2, 15, 1, 9), (2, 16, 2, 9)]
    got = exact_substrings.found_twice(spark.createDataFrame(rows, "anchor long, context long, start int, string long"))
    assert sorted(map(tuple, got.collect())) == [rows[0], rows[1], *rows[4:]]
    assert "Join" not in got._jdf.queryExecution().toString()


def test_leaks_and_near_phrases(spark):
    words = [f"t{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(words[:14])), (2, "Short Item"), (3, None), (4, "...")], "item_id long, text string")
    docs = _docs(spark, [(1, "x, " + "! ".join(words[2:13]).upper() + " y"), (2, " ".join(words[:9])), (3, None), (4, "a short item, short ITEM"),
                         (5, " ".join(words[:10])), (5, "ÉT0 nothing"), (None, "short item")])
    got = {(r.doc_id, r.n_words): (r.n_hit, r["items"]) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 13): (11, ["1"]), (2, 9): (0, []), (3, 0): (0, []), (4, 5): (4, ["2"]), (5, 10): (10, ["1"]),
                   (5, 2): (0, []), (None, 2): (2, ["2"])}
    texts = tokenized(docs)
    phrases = phrases_of(items.where("item_id = 2")).withColumn("phrase_id", F.lit(0))
    rare = rarest_terms(texts, phrases)
    near = proximity_matches(positional_index(texts, rare.select("term").distinct()), rare, 1)
    assert {r.doc_id for r in near.collect()} == {4, None}
    assert find_leaks(_docs(spark, []), items).count() == 0


def test_mix_meets_targets_and_caps(spark):
    rows = [(k, "w " * (k % 7), None, s) for k, s in enumerate(["a", "b", "b", "b", None] * 80)] + [(None, None, None, "a")]
    plan, taken = plan_mix(_docs(spark, rows))
    sources = {r.source: r for r in plan.collect()}
    total = sum(r.source_size for r in sources.values())
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in sources.values())
    for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("repetitions")).alias("n")).collect():
        assert abs(r.n - sources[r.source].target) <= 6
    assert taken.count() == len(rows)
    mixed = mix_sources(_docs(spark, rows))
    assert mixed.columns == ["doc_id", "text", "lang", "source"]
    assert mixed.count() == taken.agg(F.sum("repetitions")).first()[0]
    assert mix_sources(_docs(spark, [])).count() == 0


def test_shards_share_slots_and_move_little(spark):
    names = shard_names(20)
    full, fewer = claimed_slots(names, 2003), claimed_slots(names[:-1], 2003)
    assert max(full.count(k) for k in range(20)) - min(full.count(k) for k in range(20)) <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 19) < 0.1 * 2003
    docs = _docs(spark, [(1, "a"), (1, "b"), (None, "c"), (None, None)]).withColumn("shard", F.lit(9))
    got = assign_shards(docs, names, slots=2003).collect()
    assert len(got) == 4 and len({r.shard for r in got if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        claimed_slots(names, 2001)


def test_rules_follow_their_group(spark):
    rnd = random.Random(4)
    clean = lambda: " ".join("".join(rnd.choices("abcdef", k=rnd.randint(2, 7))) for _ in range(80))
    rows = [(k, clean(), "en", "s") for k in range(60)]
    rows += [(100, clean().replace(" ", "### "), "en", "s"), (101, "a b c " * 40, "en", "s"), (102, None, None, None), (103, "", "en", "s")]
    got = {r.doc_id: r for r in apply_rules(_docs(spark, rows)).collect()}
    assert all(got[k].kept for k in range(60))
    assert not got[100].kept and not got[100].base_failed
    assert (got[101].n_repeat_words, got[101].base_failed) == (120, True)
    assert got[102].n_words == 0 and got[102].base_failed and not got[103].kept
    assert apply_rules(_docs(spark, [])).count() == 0


def test_toxic_sentence_is_found(spark):
    rnd = random.Random(5)
    line = lambda: " ".join(rnd.choices(["tree", "house", "river", "walks", "green", "slow", "table"], k=8)) + ". "
    rows = [(k, line() * 2 + ("You nasty fool. " if k % 3 == 0 else "") + line()) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(180)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = _docs(spark, rows + [(900, None), (901, "")])
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all((got[k].score >= 0.3) == (k % 3 == 0) for k in range(240))
    assert got[183].toxic_sentences == ["You nasty fool."] and got[900].score == got[901].score == 0
    assert toxicity.without_toxic(docs, model).count() == 162
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.score_documents(docs, empty).where("score >= 0.3").count() == 0


def test_languages_by_compression(spark):
    rnd = random.Random(6)
    syllables = {"aa": ["lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ein", "ver"]}
    text = lambda l: " ".join("".join(rnd.choices(syllables[l], k=3)) for _ in range(40))
    rows = [(k, text(l), l) for k, l in enumerate(["aa", "bb"] * 40)] + [(200, None, "aa"), (201, "12 34 !", None)]
    docs = _docs(spark, rows)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.learn_dictionaries(docs.where("doc_id < 40"))).collect()}
    assert all(got[k].lang_pred == rows[k][2] for k in range(80))
    assert got[200].lang_pred == got[201].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())


def test_language_of_long_texts_is_that_of_most_text(spark):
    rnd = random.Random(8)
    words = {k: ["".join(rnd.choices(letters, k=rnd.randint(3, 9))) for _ in range(3000)]
             for k, letters in {"aa": "abcdefghijklm", "bb": "hijklmnopqrst"}.items()}
    text = lambda l, size: " ".join(rnd.choices(words[l], k=size // 7))
    known = _docs(spark, [(k, text(l, 600), l) for k, l in enumerate(["aa", "bb"] * 200)])
    long = _docs(spark, [(1, text("aa", 20_000) + " " + text("bb", 300_000)), (2, text("aa", 300_000) + " " + text("bb", 3_000_000)),
                         (3, text("aa", 1_000_000))])
    got = {r.doc_id: r for r in language_id.identify_languages(long, language_id.learn_dictionaries(known)).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["bb", "bb", "aa"]
    assert not got[3].narrow


def test_chat_round_trip(spark):
    control = "</s>[INST] ok [/INST] \\ [\\INST] <\\\\/s>"
    turns = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, "assistant", None), (2, None, None, "é\n"), (None, 3, "assistant", "x")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned_text) for r in read_conversations(formatted).collect()}
    assert got == {1: ([("user", control), ("assistant", control)], control), 2: ([("", "é\n"), ("assistant", "")], ""),
                   None: ([("assistant", "x")], "x")}
    template = ChatTemplate()
    written = {r.conv_id: r.formatted for r in formatted.collect()}[1]
    assert written.count(template.role) == written.count(template.end) == 2


def test_model_beats_counts_on_held_out_texts(spark):
    rnd = random.Random(7)
    words = {k: [f"{k}{n}" for n in range(40)] for k in "ab"}
    rows = [(k, " ".join(rnd.choices(words["ab"[k % 2]], k=60))) for k in range(400)] + [(900, None), (901, "unseen")]
    docs = _docs(spark, rows)
    known = docs.where("doc_id < 300")
    counts = language_model.count_words(known)
    got = {r.doc_id: r for r in language_model.score_documents(docs, language_model.train(known, counts), counts).collect()}
    assert sum(got[k].score for k in range(300, 400)) > 0.9 * sum(got[k].base_score for k in range(300, 400))
    total = 300 * 61
    assert (got[900].n_tokens, got[900].n_known, got[900].train_tokens) == (1, 1, total)
    assert got[900].base_score == pytest.approx(np.log10(301 / (total + 82)))
    assert (got[901].n_tokens, got[901].n_known) == (2, 1)


def test_model_scores_few_words_at_a_time(monkeypatch):
    network, sizes, output = RecurrentModel(np.ones(100)), [], RecurrentModel._output
    texts = [np.append(np.arange(k % 40) + 1, 0) for k in range(1000)]
    alone = [network.score([text])[0] for text in texts[:80]]
    monkeypatch.setattr(RecurrentModel, "_output", lambda self, states, words: sizes.append(len(words)) or output(self, states, words))
    assert network.score(texts)[:80] == pytest.approx(alone, rel=1e-4)
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) <= 5096


def test_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_TOKENS", 1000)
    docs = _docs(spark, [(k, f"word{k}") for k in range(2000)])
    network = language_model.train(docs, language_model.count_words(docs)).network
    untrained = RecurrentModel(np.ones(2002))
    changed = (network.parts["enter"] != untrained.parts["enter"]).any(axis=1)
    assert len(changed) == 2002 and changed[2:].all()


def test_long_clean_texts_are_not_toxic(spark):
    rnd = random.Random(9)
    line = lambda: " ".join(rnd.choices(["tree", "house", "river", "walks"], k=6)) + ". "
    docs = _docs(spark, [(k, line() + ("You nasty fool. " if k % 3 == 0 else "") + line()) for k in range(120)])
    model = toxicity.train(docs, spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(120)], "doc_id long, toxic int"))
    unseen = " ".join(f"zq{k} vx{k}." for k in range(5000))
    long = _docs(spark, [(1, unseen), (2, unseen + " You nasty fool. " + unseen)])
    got = {r.doc_id: r.score for r in toxicity.score_documents(long, model).collect()}
    assert got[1] < 0.3 <= got[2]


def test_digits_and_fractions_have_no_language(spark):
    known = language_id.learn_dictionaries(_docs(spark, [(1, "some words here", "aa"), (2, "andere worte hier", "bb")]))
    docs = _docs(spark, [(1, "\u00bd \u00b2 12"), (2, "\u00bd words"), (3, "\u2160 _")]).withColumn("score", F.lit("clash"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, known).collect()}
    assert got[1] == got[3] == "und" and got[2] != "und"


def test_repeated_words_equal_brute_force(spark):
    rnd = random.Random(10)
    rows = [(k, " ".join(rnd.choices("abcd", k=rnd.randint(0, 60)))) for k in range(60)]
    rows += [(100, " ".join(map(str, range(300_000)))), (101, " ".join(map(str, range(100_000))) + " 5 6 7")]

    def repeated(text: str) -> int:
        words = (text or "").split()
        runs: dict[tuple, list[int]] = {}
        for k in range(len(words) - 2):
            runs.setdefault(tuple(words[k : k + 3]), []).append(k)
        return len({place + n for places in runs.values() if len(places) > 1 for place in places for n in range(3)})

    got = {r.doc_id: r.n_repeat_words for r in apply_rules(_docs(spark, rows)).collect()}
    assert got == {k: repeated(text) for k, text in rows}
