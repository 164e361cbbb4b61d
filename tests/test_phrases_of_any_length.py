"""Frequent phrases and next words on remarks made up for the test, against plain counting."""

from __future__ import annotations

import random
from collections import Counter

from remarklens.operators import phrases
from remarklens.operators.phrases import distinctive_phrases, frequent_phrases, phrase_templates

STOP = {"the", "of"}


def test_equals_counting_all_runs(spark):
    rng = random.Random(4)
    stock = ["payment will follow next week", "sent the final offer again today", "customer asked for a call"]
    texts = [" ".join(rng.choice([*stock, "the", "of", "offer", "call back", "next"]) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    counts: Counter = Counter()
    for text in texts:
        words = text.split()
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if words[j - 1] in STOP or words[i] in STOP:
                    break
                counts[tuple(words[i:j])] += 1
    frequent = {p: n for p, n in counts.items() if n > 12}
    inside = {(part, n) for p, n in frequent.items() for part in (p[1:], p[:-1])}
    expected = {(" ".join(p), len(p), n) for p, n in frequent.items() if (p, n) not in inside}
    stop = spark.createDataFrame([(w, "core") for w in STOP], "word string, lexicon string")
    found = [tuple(r) for r in frequent_phrases(spark.createDataFrame([(t,) for t in texts], "text string"), stop, above=12).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and max(n for _, n, _ in found) > 4
    assert frequent_phrases(spark.createDataFrame([], "text string"), stop).count() == 0


def test_templates_need_a_gap_that_varies(spark):
    days = ["monday", "tuesday", "friday", "monday"]
    rows = [("Demo", f"will pay by {d}") for d in days] + [("Demo", "of the of " + d) for d in days]
    stop = spark.createDataFrame([(w, "core") for w in STOP], "word string, lexicon string")
    found = phrase_templates(spark.createDataFrame(rows, "stage string, text string"), stop, "stage").collect()
    assert [tuple(r) for r in found] == [("Demo", "will pay by *", 4, 3, 1)]


def test_strengths_of_very_large_counts(spark):
    n = 5_000_000_000
    rows = [("a", "x", 2 * n), ("a", "y", n), ("b", "x", n), ("b", "y", 2 * n)]
    found = distinctive_phrases(spark.createDataFrame(rows, "stage string, phrase string, n long"), ["stage"]).collect()
    assert {(r["stage"], r["phrase"]) for r in found} == {("a", "x"), ("b", "y")}


def test_templates_are_the_most_frequent_of_all(spark, monkeypatch):
    """Against plain counts, with few slots that many templates share, small groups and remarks without a group. The remarks are made up."""
    monkeypatch.setattr(phrases, "SLOTS", 16)
    rng = random.Random(5)
    rows = [(rng.choice(["open", "open", "won", None]), " ".join(rng.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=rng.randint(2, 12)))) for _ in range(400)]
    rows += [("rare", "a b c d"), ("rare", "a b c e")]
    fillings: dict = {}
    for group, text in rows:
        words = text.split()
        for i in range(len(words) - 3):
            for gap in (1, 2, 3):
                run = words[i : i + 4]
                filling, run[gap] = run[gap], "*"
                fillings.setdefault((group, " ".join(run)), Counter())[filling] += 1
    expected = set()
    for group in {g for g, _ in rows}:
        found = [(-sum(n.values()), t, len(n)) for (g, t), n in fillings.items() if g == group and 2 * max(n.values()) <= sum(n.values()) and set(t.split()) - {"*", "a", "b"}]
        expected |= {(group, t, -n, different, rank) for rank, (n, t, different) in enumerate(sorted(found)[:5], 1)}
    stop = spark.createDataFrame([("a", "made up"), ("b", "made up")], "word string, lexicon string")
    remarks = spark.createDataFrame(rows, "stage string, text string")
    assert {tuple(r) for r in phrases.phrase_templates(remarks, stop, "stage", 5).collect()} == expected
