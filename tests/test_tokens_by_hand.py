"""Windows, stop words, tags, author lists, previews and report weights, on rows made up for the tests and worked out by hand."""

from __future__ import annotations

import math

import pytest

from remarklens.operators import prepare as P
from remarklens.operators import ranking as R
from remarklens.operators import tokens as T
from remarklens.operators import weights as Wt


@pytest.fixture
def tokens(spark):
    rows = [(1, "rep_a", i + 1, w) for i, w in enumerate("the client is good the end".split())] + [(2, "rep_b", 1, "unseen")]
    return spark.createDataFrame(rows, "activity_id long, author string, position int, word string")


def test_window_tokens_keep_repeats(spark):
    windows = spark.createDataFrame([(1, 1, ["pay", "now", "pay"]), (1, 2, ["now", "pay", "late"])], "activity_id long, start int, words array<string>")
    found = T.window_tokens(windows, keep=("activity_id", "start"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, "now"), (1, 1, "pay"), (1, 1, "pay"), (1, 2, "late"), (1, 2, "now"), (1, 2, "pay")]


def test_removed_stop_words_leave_gaps(tokens, f1_stop):
    kept = T.remove_stop_words(tokens, f1_stop)
    assert kept.columns == tokens.columns
    assert sorted((r["activity_id"], r["position"], r["word"]) for r in kept.collect()) == [(1, 2, "client"), (1, 4, "good"), (1, 6, "end"), (2, 1, "unseen")]


def test_every_dictionary_tag_of_a_word_is_a_row(tokens, f1_pos):
    tagged = T.tag_parts_of_speech(tokens.where("word IN ('good', 'unseen')"), f1_pos)
    found = sorted(((r["word"], r["pos"]) for r in tagged.collect()), key=str)
    assert found == [("good", "Adjective"), ("good", "Noun"), ("unseen", None)]


def test_keep_authors_takes_exact_names_and_repeats_nothing(spark, tokens):
    listed = spark.createDataFrame([("rep_b",), ("rep_b",), ("rep",)], "author string")
    assert [tuple(r) for r in P.keep_authors(tokens, listed).collect()] == [(2, "rep_b", 1, "unseen")]


def test_first_rows_follow_the_given_order(tokens):
    found = R.first_rows(tokens.repartition(5, "word"), ["activity_id", "position"], 3)
    assert [r["word"] for r in found.collect()] == ["the", "client", "is"]


def test_report_weights(spark):
    """Case stays, signs go, and missing reports and words count nowhere."""
    rows = [("x", "Debt,"), ("x", "Debt"), ("x", "rate"), ("y", "rate"), ("y", "12"), ("y", None), (None, "Debt")]
    found = {(r["report"], r["word"]): r for r in Wt.tf_idf_by_group(spark.createDataFrame(rows, "report string, word string")).collect()}
    assert {k: r["n"] for k, r in found.items()} == {("x", "Debt"): 2, ("x", "rate"): 1, ("y", "rate"): 1}
    assert found["x", "Debt"]["tf_idf"] == pytest.approx(2 / 3 * math.log(2))
    assert found["x", "rate"]["tf_idf"] == found["y", "rate"]["tf_idf"] == 0
