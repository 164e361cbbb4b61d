"""Groups of words, spread valence and kept promises on tables made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from remarklens.operators.promises import kept_promise_phrases
from remarklens.operators.word_links import spread_valence, word_groups
from tests.conftest import F1_SCHEMA

PAIRS = "word1 string, word2 string, n long"


def _links(pairs):
    links: Counter = Counter()
    for a, b, n in pairs:
        if a != b:
            links[a, b] += n
            links[b, a] += n
    return links


def _merged_in_turn(pairs):
    """Groups by the same rule, with sets and loops."""
    links = _links(pairs)
    groups = {frozenset([w]) for a, b, _ in pairs for w in (a, b)}
    size = {g: sum(n for (a, _), n in links.items() if a in g) for g in groups}
    total = sum(size.values())
    while True:
        picks = {}
        for g in groups:
            gains = [(-(total * sum(links[a, b] for a in g for b in h) - size[g] * size[h]), min(h), h) for h in groups if h != g]
            best = min(gains, default=(0,), key=lambda x: x[:2])
            if best[0] < 0:
                picks[g] = best[2]
        if not picks:
            return {(w, min(g), len(g)) for g in groups for w in g}
        for g, h in picks.items():
            one, other = (next(x for x in groups if y <= x) for y in (g, h))
            groups = groups - {one, other} | {one | other}
        size = {g: sum(n for (a, _), n in links.items() if a in g) for g in groups}


def test_groups_equal_merging_in_turn(spark):
    rng = random.Random(7)
    words = [f"{team}{i}" for team in "abcd" for i in range(6)]
    inside = [(x, y, rng.randint(80, 90)) for x in words for y in words if x[0] == y[0] and rng.random() < 0.6]
    pairs = inside + [("a1", "b1", 76), ("c2", "d2", 80), ("alone", "alone", 99)]
    edges = spark.createDataFrame(pairs, "src string, dst string, n long")
    expected = _merged_in_turn(pairs)
    for parts in (1, 7):
        assert {tuple(r) for r in word_groups(edges.repartition(parts)).collect()} == expected
    assert ("alone", "alone", 1) in expected and all(w[0] == g[0] for w, g, _ in expected)
    ties = [(f"w{i}", f"w{(i + 1) % 9}", 100) for i in range(9)]
    found = word_groups(spark.createDataFrame(ties, "src string, dst string, n long"))
    assert {tuple(r) for r in found.collect()} == _merged_in_turn(ties)
    assert word_groups(edges.limit(0)).count() == 0


def test_valence_equals_the_dense_solution(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    pairs = [(rng.choice(words), rng.choice(words), rng.randint(1, 20)) for _ in range(60)] + [("self", "self", 4)]
    scores = {"w1": 3, "w2": -4, "w9": 1, "self": 2, "absent": 5}
    names = sorted({w for a, b, _ in pairs for w in (a, b)})
    weight = np.zeros((len(names), len(names)))
    for (a, b), n in _links(pairs).items():
        weight[names.index(a), names.index(b)] = n
    own = np.array([scores.get(w, 0) for w in names], float)
    share = weight / np.maximum(weight.sum(1, keepdims=True), 1)
    share[weight.sum(1) == 0] = np.eye(len(names))[weight.sum(1) == 0]
    expected = dict(zip(names, np.linalg.solve(np.eye(len(names)) - share / 2, own / 2)))
    lexicon = spark.createDataFrame(list(scores.items()), "word string, score int")
    found = spread_valence(spark.createDataFrame(pairs, PAIRS), lexicon).collect()
    assert sorted(r["word"] for r in found) == names
    assert all(abs(r["valence"] - expected[r["word"]]) < 1e-6 and r["score"] == scores.get(r["word"]) for r in found)
    assert spread_valence(spark.createDataFrame([], PAIRS), lexicon).count() == 0


def test_the_next_promise_or_payment_decides(spark):
    import datetime as dt

    def row(account, day, outcome, text="will pay soon will pay", user="rep", logged=0):
        at = dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
        return (1, account, "Call", text, outcome, "North", "Collection", user, "Out", at, at + dt.timedelta(minutes=logged))

    promise = "Promise to Pay"
    rows = [
        row("kept", 0, promise), row("kept", 0, promise), row("kept", 0.1, "Open"), row("kept", 9, "Paid", user=None),
        row("broken", 0, promise), row("broken", 0.2, promise, "nothing"), row("broken", 3, "Paid"),
        row("tie", 0, promise), row("tie", 1, promise, "nothing"), row("tie", 1, "Paid"),
        row("logged later", 0, promise), row("logged later", 0, "Paid", logged=5),
        row("no answer", 0, promise, "never heard again"), row(None, 5, "Paid"),
    ]
    stop = spark.createDataFrame([("soon", "core")], "word string, lexicon string")
    found = kept_promise_phrases(spark.createDataFrame(rows, F1_SCHEMA), stop)
    assert [tuple(r) for r in found.collect()] == [("will pay", 5, 4, 0.8)]
