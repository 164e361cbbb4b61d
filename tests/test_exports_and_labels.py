"""Merging exports, suggesting stages, related words and topics, with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from remarklens.operators.exports import merge_export
from remarklens.operators.labels import suggest_labels
from remarklens.operators.matrix import cosine_with_author
from remarklens.operators.neighbours import related_words
from remarklens.operators.ranking import top_k_with_ties
from remarklens.operators.vectors import decompose


def test_exports_merge_in_any_order(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "a", day(1)), (1, None, day(3)), (2, "b", day(2)), (2, "b", day(2)), (3, None, day(4)), (3, "z", day(4)), (3, "é", day(4))]
    frame = lambda part: spark.createDataFrame(part, "activity_id long, text string, logged_at timestamp")
    want = {(1, None, day(3)), (2, "b", day(2)), (3, "é", day(4))}
    for order in ((0, 3, 7), (3, 5, 0), (0, 7, 7)):
        current = None
        for cut in order:
            current = merge_export(current, frame(rows[cut:]))
            current = merge_export(current, frame(rows[:cut]))
        assert current.count() == 3 and {tuple(r) for r in current.collect()} == want


def test_stage_is_suggested_by_words(spark):
    at = dt.datetime(2024, 1, 1)
    known = [("Demo", "good demo good"), ("Demo", "screen"), ("Paid", "payment good")]
    asked = ["good good unknown", "payment", "nothing known", ""]
    rows = [(i, at, s, t) for i, (s, t) in enumerate(known + [("", t) for t in asked])]
    frame = spark.createDataFrame(rows, "activity_id long, logged_at timestamp, stage string, text string")
    found = {r["activity_id"]: r for r in suggest_labels(frame, "stage").collect()}
    # Four different words; Demo has 4 tokens and Paid 2, with one added to each count.
    demo, paid = 2 / 3 * (3 / 8) ** 2, 1 / 3 * (2 / 6) ** 2
    assert found[3]["stage"] == "Demo" and found[3]["confidence"] == pytest.approx(demo / (demo + paid))
    demo, paid = 2 / 3 * 1 / 8, 1 / 3 * 2 / 6
    assert found[4]["stage"] == "Paid" and found[4]["confidence"] == pytest.approx(paid / (demo + paid))
    assert [found[i]["stage"] for i in (5, 6)] == ["Demo"] * 2 and found[6]["confidence"] == pytest.approx(2 / 3)
    none = suggest_labels(frame.where("stage = ''"), "stage").collect()
    assert len(none) == 4 and all(r["stage"] is None and r["confidence"] is None for r in none)


def test_similarity_to_one_author(spark):
    rows = [("a", "x", 3.0), ("a", "y", 4.0), ("b", "x", 1.0), ("c", "z", 2.0), ("d", "x", 0.0)]
    found = cosine_with_author(spark.createDataFrame(rows, "author string, word string, tf_idf double"), "a")
    assert {r["author"]: r["cosine"] for r in found.collect()} == {"b": pytest.approx(0.6), "c": 0.0, "d": None}


def test_related_words(spark):
    angles = {"a": 0, "b": 10, "c": 25, "d": 180}
    rows = [(w, [2 * math.cos(math.radians(x)), 2 * math.sin(math.radians(x))]) for w, x in angles.items()] + [("short", [0.0, 0.0])]
    found = related_words(spark.createDataFrame(rows, "word string, vector array<double>"), 2).collect()
    assert {(r["word"], r["rank"]): r["related_word"] for r in found} == {
        ("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "b", ("c", 2): "a", ("d", 1): "c", ("d", 2): "b",
    }
    assert next(r["similarity"] for r in found if r["word"] == "a") == pytest.approx(math.cos(math.radians(10)), abs=0.1)


def test_many_ties_stay(spark):
    rows = [(f"author{i}", 1.0) for i in range(3000)] + [("best", 2.0), ("low", 0.5), ("none", None)]
    frame = spark.createDataFrame(rows, "author string, score double")
    assert top_k_with_ties(frame, "score", 1).count() == 1
    kept = top_k_with_ties(frame, "score", 10)
    assert kept.count() == 3001
    assert "Window" not in kept._jdf.queryExecution().executedPlan().toString()
    assert top_k_with_ties(frame, "score", 1, ascending=True).first()["author"] == "low"


def test_word_with_only_zero_cells_has_a_vector(spark):
    cells = spark.createDataFrame([("a", "a", 2.0), ("b", "b", 0.0), ("c", "c", 1.0), ("a", "b", 0.0), ("b", "a", 0.0)], "word1 string, word2 string, pmi double")
    _, vectors = decompose(cells, 1)
    assert {r["word"]: [round(x, 6) for x in r["vector"]] for r in vectors.collect()} == {"a": [1.0], "b": [0.0], "c": [0.0]}
