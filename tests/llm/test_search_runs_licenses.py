"""Ranked search, periodic runs and licence notices: against brute force on small made-up rows, and odd input."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from patronflow.llm import licenses, periodic_runs, search
from patronflow.llm.common import terms

DOCS = "doc_id long, text string, n_words long, score string, query long"
# Made up: null, empty and wordless texts, a repeated row, null ids, one long text, and columns with clashing names.
ODD = [
    (1, None, 7, "x", 1), (2, "", 0, "x", 1), (3, " \n.,!\t ", None, None, None), (4, "One two-THREE two", 3, "a", 4),
    (4, "One two-THREE two", 3, "a", 4), (None, "two", None, None, None), (6, "é ü 漢字 " * 20_000, 2, "b", 0),
]
QUERIES = "item_id long, text string, doc_id long"


def brute_force_ranking(docs: list[str | None], query: str, best: int) -> list[tuple[int, int]]:
    held = [Counter(terms((t or "").encode())) for t in docs]
    documents, total = sum(map(bool, held)), sum(c.total() for c in held)
    scores = []
    for doc_id, tf in enumerate(held):
        score = 0
        for word in terms(query.encode()):
            if tf[word]:
                w = search.weight(documents, sum(word in c for c in held))
                m = search.length_part(tf.total(), documents, total)
                score += w * (1_000_000_000 * tf[word] // (1000 * tf[word] + 12 * m))
        if score:
            scores.append((doc_id, score))
    return sorted(scores, key=lambda x: (-x[1], x[0]))[:best]


@pytest.mark.parametrize("at_once", [40, 1_000_000])
def test_ranking_equals_brute_force(at_once, monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    words = [f"w{n}" for n in range(30)]
    often = [1 / (n + 1) for n in range(30)]
    docs = [" ".join(rng.choices(words, often, k=rng.choice([0, 3, 10, 40]))) for _ in range(300)]
    docs += docs[:150]  # copies have equal scores
    held = [Counter(terms(t.encode())) for t in docs]
    documents, total = sum(map(bool, held)), sum(c.total() for c in held)
    known = {w.encode(): n for n, w in enumerate(words)}
    weights = {n: search.weight(documents, sum(w in c for c in held)) for w, n in known.items()}
    asked = [" ".join(rng.choices(words, k=rng.choice([1, 2, 8]))) for _ in range(40)]
    queries = [
        (q, [(n, k * weights[n]) for n, k in sorted(Counter(known[w] for w in terms(text.encode())).items(),
                                                    key=lambda x: -weights[x[0]])])
        for q, text in enumerate(asked)
    ]
    searcher = search.Searcher(known, queries, documents, total, 5)
    searcher.add({"id": list(range(len(docs))), "text": [t.encode() for t in docs]})
    found: dict[int, list[tuple[int, int]]] = {}
    for query, doc_id, score in searcher.results():
        found.setdefault(query, []).append((doc_id, score))
    assert [found.get(q, []) for q in range(40)] == [brute_force_ranking(docs, text, 5) for text in asked]


def test_frequent_terms_open_no_accumulators_once_the_best_are_certain():
    rare, others = [np.array([0, 1])] * 3, [np.array([1])] * 50
    postings = search.Postings(rare + others, [100] * 53)
    assert postings.search([(0, 5000), (1, 10)], 3)[0].tolist() == [0, 1, 2]
    assert len(postings.search([(1, 10)], 3)[0]) == 53  # alone, the common term ranks every document, all equal


def test_search_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    queries = spark.createDataFrame([(8, "TWO", 1), (8, "TWO", 1), (None, "one zebra", 1), (9, None, 1), (10, "?", 1)], QUERIES)
    rows = [tuple(r) for r in search.rank_documents(docs, queries, 2).collect()]
    best = brute_force_ranking([row[1] for row in ODD], "two", 2)
    want = [(8, rank, ODD[place][0], score) for rank, (place, score) in enumerate(best, 1)]
    assert sorted(r for r in rows if r[0] == 8) == sorted(want * 2)
    assert {r[2] for r in rows if r[0] is None} == {4} and not {9, 10} & {r[0] for r in rows}
    empty = docs.limit(0)
    assert search.rank_documents(empty, queries).count() == search.rank_documents(docs, queries.limit(0)).count() == 0


def brute_force_runs(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - start >= max(least, 2 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 8)):
            size, kinds = rng.choice([0, 1, 5, 13, 40, 300]), rng.choice([1, 2, 3, 6])
            text = [rng.randrange(kinds) for _ in range(size)]
            if size > 4 and rng.random() < 0.6:  # a long repetition up to the end
                start = rng.randrange(size)
                period = rng.randrange(1, (size - start) // 2 + 2)
                text[start:] = [text[start + i % min(period, size - start)] for i in range(size - start)]
            texts.append(text)
        least = rng.choice([2, 4, 12])
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts], least)
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [brute_force_runs(t, least) for t in texts]


def test_every_two_places_reach_the_sample_together():
    cover, period = periodic_runs.COVER, periodic_runs.PERIOD
    for a in range(period):
        for b in range(period):
            steps = periodic_runs.AHEAD[a, b]
            assert {(a + steps) % period, (b + steps) % period} <= set(cover)


def test_runs_of_texts_collapse_to_one_period(spark):
    rows = [*ODD, (7, "start " + "a b c\n" * 5 + "end", 1, None, None), (8, "x " * 11, 1, None, None)]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[7].collapsed == "start a b c end" and [tuple(r) for r in found[7].runs] == [(1, 15, 3)]
    assert found[8].collapsed == " ".join("x" * 11) and found[8].runs == []  # too short for a run
    assert found[6].collapsed == "é ü 漢字" and [tuple(r) for r in found[6].runs] == [(0, 60_000, 3)]
    assert {(found[i].n_words, found[i].collapsed) for i in (1, 2)} == {(0, "")} and None in found
    assert periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).count() == len(rows)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_matching_statistics_and_phrases_equal_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        automaton = licenses.TemplateAutomaton(
            [(f"t{n}", " ".join(rng.choices("abc", k=rng.randrange(9)))) for n in range(3)])
        words = terms(" ".join(rng.choices("abcd", k=30)).encode())
        templates = [t for _, t in automaton.templates]
        parts = {t[i:j] for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        lengths = {end: length for end, length, _ in automaton.statistics(words)}
        for end in range(1, 31):
            assert lengths.get(end, 0) == max((n for n in range(1, end + 1) if tuple(words[end - n : end]) in parts), default=0)
        phrases = [(label, i, i + len(t)) for label, t in automaton.templates if len(t) < licenses.LONG_MATCH
                   for i in range(len(words)) if tuple(words[i : i + len(t)]) == t]
        assert sorted(phrases) == [s[:3] for s in automaton.scan(words) if s[2] - s[1] < licenses.LONG_MATCH]


def test_edited_notices_are_found_and_other_texts_are_not(spark):
    notice = dict(licenses.NOTICES[3:4])["BSD"]
    edited = notice.replace("source and binary", "text or binary").replace("above copyright", "foregoing copyright", 1)
    plain = "source code must retain its licence and the terms of the road are with the river"
    rows = [*ODD, (10, f"# {edited}\nMIT License, mit\nLICENSE", 1, "z", None), (11, plain, 1, "z", None), (12, notice[:200], 1, "z", None)]
    automaton = [*licenses.PHRASES, *licenses.NOTICES]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, DOCS), automaton).collect()}
    assert {s.label for s in found[10].spans} == {"BSD", "mit"} and sum(s.label == "mit" for s in found[10].spans) == 2
    assert 0.8 <= next(s.covered for s in found[10].spans if s.label == "BSD") < 1
    assert all(not r.spans for i, r in found.items() if i != 10)
    assert found[4].n_words == 4 and found[1].n_words == found[2].n_words == found[3].n_words == 0
    assert licenses.find_licenses(spark.createDataFrame([], DOCS), automaton).count() == 0
    assert licenses.find_licenses(spark.createDataFrame(rows, DOCS), []).where("size(spans) > 0").count() == 0
