"""Operators on a hand-sized activity table with hand-checked results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from remarklens.functions.text import clean_remark
from remarklens.operators import authors as A
from remarklens.operators import cooccurrence as C
from remarklens.operators import matrix as M
from remarklens.operators import phrases as Ph
from remarklens.operators import prepare as P
from remarklens.operators import ranking as R
from remarklens.operators import sentiment as S
from remarklens.operators import tokens as T
from remarklens.operators import weights as Wt
from remarklens.operators import words as W
from remarklens.operators.graph import seed_words, word_graph_edges, word_graph_vertices, word_neighborhood
from remarklens.operators.profile import profile_table
from remarklens.sources.lexicons import extend_stop_words, load_lexicon, stop_set


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture
def remarks(f1):
    return P.prepare_remarks(f1)


def test_preparation_counts(f1, remarks):
    assert f1.count() == 10
    assert P.drop_incomplete(f1).count() == 7
    assert remarks.count() == 6
    ids = {r["activity_id"] for r in remarks.collect()}
    assert 6 not in ids and 7 in ids
    seven = remarks.where("activity_id = 7").first()
    assert seven["text"] == " " and seven["len"] == 1


def test_flag_complete_marks_every_form_of_missing(f1):
    flags = {r["activity_id"]: r["is_complete"] for r in P.flag_complete(f1).collect()}
    assert [flags[i] for i in range(1, 11)] == [True] * 7 + [False] * 3


def test_cleaning_fuses_neighbours(remarks):
    texts = {r["activity_id"]: r["text"] for r in remarks.collect()}
    assert texts[2] == "Payment followup on "
    assert texts[4] == "Payment delayagain"
    assert texts[5] == "Good price for caf payment"


def test_tokens(remarks):
    toks = T.tokenize(remarks)
    words = [r["word"] for r in toks.collect()]
    assert len(words) == 25 and len(set(words)) == 18
    assert {"followup", "delayagain", "caf"} <= set(words)
    positions = sorted(r["position"] for r in toks.where("activity_id = 3").collect())
    assert positions == list(range(1, 12))


def test_author_filters(remarks):
    assert P.filter_author_regex(remarks, "rep_a").count() == 4
    assert P.filter_author(remarks, "rep_a").count() == 3


def test_author_counts_and_medians(remarks):
    report = A.author_activity_report(remarks)
    rows = {r["author"]: (r["n"], r["median_len"], r["display_order"]) for r in report.collect()}
    assert rows == {"rep_a": (3, 20.0, 1), "rep_b": (2, 36.0, 2), "rep_ab": (1, 26.0, 3)}


def test_top_words_and_pos(remarks, f1_stop, f1_pos):
    top = W.top_words(remarks, f1_stop, 3)
    assert [(r["word"], r["n"], r["display_order"]) for r in top.collect()] == [
        ("payment", 4, 1), ("good", 3, 2), ("price", 2, 3)
    ]
    pos = W.pos_word_counts(remarks, f1_stop, f1_pos, ["Adjective"])
    assert as_dict(pos, "word", "n") == {"good": 3, "bad": 1}


def test_term_counts_rows(remarks):
    assert Wt.term_counts(T.tokenize(remarks)).count() == 22


def test_bigrams_do_not_bridge_stop_words(remarks, f1_stop):
    counts = Ph.bigram_counts(remarks, f1_stop)
    rows = {(r["word1"], r["word2"]): r["n"] for r in counts.collect()}
    assert len(rows) == 8 and rows[("good", "price")] == 2
    assert all(v == 1 for k, v in rows.items() if k != ("good", "price"))
    assert ("bad", "client") not in rows


def test_trigrams(remarks, f1_stop):
    tri = Ph.ngram_counts(remarks, f1_stop, 3)
    phrases = {" ".join([r["word1"], r["word2"], r["word3"]]): r["n"] for r in tri.collect()}
    assert phrases["demo good price"] == 1 and phrases["good demo good"] == 1


def test_ngram_rows_per_remark(remarks):
    for n in (1, 2, 3, 8):
        grams = T.ngrams(remarks, n).groupBy("activity_id").count()
        got = as_dict(grams, "activity_id", "count")
        lengths = {r["activity_id"]: r["L"] for r in remarks.select("activity_id", F.size(F.split(F.trim(F.lower("text")), " +")).alias("L")).collect()}
        for rid, length in lengths.items():
            expected = max(length - n + 1, 0) if rid != 7 else 0
            assert got.get(rid, 0) == expected


def test_unigram_probabilities(remarks):
    p = as_dict(C.unigram_probabilities(T.tokenize(remarks)), "word", "p")
    assert p["payment"] == pytest.approx(0.16)
    assert p["good"] == pytest.approx(0.12)
    assert p["the"] == pytest.approx(0.08)
    assert p["bad"] == pytest.approx(0.04)
    assert sum(p.values()) == pytest.approx(1.0)


def test_window_pairs(remarks):
    windows = T.context_windows(remarks, 8)
    assert windows.count() == 4
    pairs = C.cooccurrence_probabilities(windows)
    rows = {(r["word1"], r["word2"]): r["n"] for r in pairs.collect()}
    assert len(rows) == 94 and sum(rows.values()) == 241
    assert rows[("the", "the")] == 4 and rows[("the", "bad")] == 4 and rows[("the", "payment")] == 2
    assert all(rows[(b, a)] == n for (a, b), n in rows.items())
    assert sum(r["p"] for r in pairs.collect()) == pytest.approx(1.0)


def test_pmi(remarks):
    unigrams = C.unigram_probabilities(T.tokenize(remarks))
    pairs = C.cooccurrence_probabilities(T.context_windows(remarks, 8))
    pmi = C.pmi_matrix(C.normalized_cooccurrence(pairs, unigrams, above=3))
    rows = {(r["word1"], r["word2"]): r["pmi"] for r in pmi.collect()}
    assert len(rows) == 25
    assert len({w for pair in rows for w in pair}) == 5
    assert rows[("the", "the")] == pytest.approx(0.413863, abs=1e-6)
    assert rows[("the", "bad")] == pytest.approx(0.714893, abs=1e-6)
    assert rows[("bad", "client")] == pytest.approx(1.015923, abs=1e-6)


def test_tf_idf_and_cosine(remarks, spark):
    weights = Wt.tf_idf(Wt.with_totals(Wt.term_counts(T.tokenize(remarks))))
    tfidf = {(r["author"], r["word"]): r["tf_idf"] for r in weights.collect()}
    assert tfidf[("rep_ab", "caf")] == pytest.approx(0.219722, abs=1e-6)
    assert tfidf[("rep_b", "the")] == pytest.approx(0.169017, abs=1e-6)
    assert tfidf[("rep_a", "good")] == pytest.approx(0.115847, abs=1e-6)
    assert all(v == 0 for (a, w), v in tfidf.items() if w == "payment")
    tf_sums = weights.groupBy("author").agg(F.sum("tf").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in tf_sums)
    top = A.top_authors(remarks)
    dtm = M.document_term_matrix(weights, top)
    cos = {(r["author1"], r["author2"]): r["cosine"] for r in M.cosine_similarity_of_keys(dtm, top).collect()}
    assert cos[("rep_a", "rep_ab")] == pytest.approx(0.141289, abs=1e-6)
    assert cos[("rep_a", "rep_b")] == 0 and cos[("rep_ab", "rep_b")] == 0
    tied = Wt.top_tf_idf_terms(weights, top, 1)
    assert tied.count() == 2
    assert Wt.top_tf_idf_terms(weights, top, 4).count() == 6


def test_cosine_of_an_all_zero_row_is_null(spark):
    cells = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0)], "row_key string, col_key string, value double")
    keys = spark.createDataFrame([("a",), ("b",), ("z",)], "author string")
    cos = {(r["author1"], r["author2"]): r["cosine"] for r in M.cosine_similarity_of_keys(cells, keys).collect()}
    assert cos == {("a", "b"): pytest.approx(1.0), ("a", "z"): None, ("b", "z"): None}


def test_cosine_of_all_pairs_matches_brute_force(spark):
    # Made-up cells: a key with no cells, an explicit zero, negative values,
    # keys that differ only by case, and a column every row shares.
    cells = [
        ("Bo", "x", 1.0), ("Bo", "y", 2.0), ("al", "x", -1.0), ("al", "z", 3.0), ("cy", "w", 4.0),
        ("cy", "y", 0.0), ("bo", "x", 2.0), ("bo", "y", 4.0), ("dee", "v", 1.5), ("dee", "x", 0.5),
        ("ed", "u", 2.0),
    ]
    keys = sorted({c[0] for c in cells} | {"zed"})
    cells_df = spark.createDataFrame(cells, "row_key string, col_key string, value double")
    keys_df = spark.createDataFrame([(k,) for k in keys], "author string")
    got = M.cosine_similarity_all(cells_df, keys_df, row_block=2, col_block=3).collect()
    vec = {k: {} for k in keys}
    for r, c, v in cells:
        vec[r][c] = v
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            na = sum(v * v for v in vec[a].values()) ** 0.5
            nb = sum(v * v for v in vec[b].values()) ** 0.5
            dot = sum(v * vec[b].get(c, 0.0) for c, v in vec[a].items())
            expected[(a, b)] = None if na * nb == 0 else dot / (na * nb)
    got_map = {(r["author1"], r["author2"]): r["cosine"] for r in got}
    assert len(got) == len(keys) * (len(keys) - 1) // 2
    assert set(got_map) == set(expected)
    for pair, value in expected.items():
        assert got_map[pair] == (None if value is None else pytest.approx(value, abs=1e-12)), pair
    assert got_map[("Bo", "bo")] == pytest.approx(1.0)
    assert got_map[("al", "ed")] == 0.0


def test_cosine_of_all_pairs_with_one_key(spark):
    cells = spark.createDataFrame([("a", "x", 1.0)], "row_key string, col_key string, value double")
    keys = spark.createDataFrame([("a",)], "author string")
    assert M.cosine_similarity_all(cells, keys).count() == 0


def test_author_emotion_profile(remarks, f1_stop, f1_emotion, spark):
    repeated = f1_emotion.unionByName(spark.createDataFrame([("good", "joy")], "word string, sentiment string"))
    counts = W.content_word_counts(remarks, f1_stop, ("author",))
    rows = {(r["author"], r["sentiment"]): (r["n"], r["tokens"], r["share"]) for r in S.author_emotion_profile(counts, repeated).collect()}
    assert rows == {
        ("rep_a", "joy"): (2, 6, pytest.approx(2 / 6)),
        ("rep_a", "trust"): (3, 6, pytest.approx(3 / 6)),
        ("rep_ab", "joy"): (1, 4, pytest.approx(1 / 4)),
        ("rep_ab", "trust"): (2, 4, pytest.approx(2 / 4)),
        ("rep_b", "trust"): (2, 8, pytest.approx(2 / 8)),
        ("rep_b", "anger"): (2, 8, pytest.approx(2 / 8)),
        ("rep_b", "disgust"): (1, 8, pytest.approx(1 / 8)),
    }


def test_sentiment(remarks, f1_valence, f1_stop, f1_emotion):
    counts = Wt.term_counts(T.tokenize(remarks))
    scores = as_dict(S.author_scores(counts, f1_valence), "author", "score")
    assert scores["rep_a"] == pytest.approx(2.0)
    assert scores["rep_ab"] == pytest.approx(2.0)
    assert scores["rep_b"] == pytest.approx(-1.666667, abs=1e-6)
    ranked = S.author_sentiment(counts, f1_valence, k=1)
    assert {r["author"] for r in ranked.collect()} == {"rep_a", "rep_ab"}
    lowest = S.author_sentiment(counts, f1_valence, k=1, ascending=True)
    assert [r["author"] for r in lowest.collect()] == ["rep_b"]
    contrib = {r["word"]: (r["n_authors"], r["contribution"]) for r in S.word_contributions(counts, f1_valence).collect()}
    assert contrib == {"good": (2, 4), "bad": (1, -3), "delay": (1, -1), "refund": (1, -1)}
    weighted = as_dict(S.word_contributions(counts, f1_valence, weighted=True), "word", "contribution")
    assert weighted["good"] == 6
    content = W.content_word_counts(remarks, f1_stop)
    trust = S.emotion_words(content, f1_emotion, ["trust"])
    assert as_dict(trust, "word", "n") == {"payment": 4, "good": 3}
    polarity = {r["author"]: r for r in S.author_polarity_counts(counts, f1_valence).collect()}
    assert polarity["rep_b"]["negative"] == 3 and polarity["rep_b"]["positive"] == 0
    assert polarity["rep_a"]["positive"] == 2 and polarity["rep_a"]["tokens"] == 7


def test_word_cloud_floor(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2), ("d", 1)], "word string, n long")
    cloud = W.word_cloud_weights(counts)
    assert [(r["word"], r["weight"]) for r in cloud.collect()] == [("a", 1.0), ("b", 0.6)]
    rare = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    assert [r["word"] for r in W.word_cloud_weights(rare).collect()] == ["a", "b"]


def test_graph(spark):
    # Made-up pair counts for the test.
    counts = spark.createDataFrame(
        [("payment", "due", 80), ("due", "payment", 76), ("late", "fee", 75), ("amount", "paid", 6), ("x", "amount", 5)],
        "word1 string, word2 string, n long",
    )
    edges = word_graph_edges(counts, 75)
    assert {(r["src"], r["dst"]) for r in edges.collect()} == {("payment", "due"), ("due", "payment")}
    assert {r["word"] for r in word_graph_vertices(edges).collect()} == {"payment", "due"}
    assert seed_words(["Payment Amount"]) == ["payment", "amount"]
    near = word_neighborhood(counts, ["Payment Amount"], 5)
    assert {(r["src"], r["dst"]) for r in near.collect()} == {("payment", "due"), ("due", "payment"), ("amount", "paid")}


def test_stop_lexicon_helpers(spark):
    # A made-up stop list with a repeat, a NULL, a capital and a hyphen.
    stop = spark.createDataFrame(
        [("the", "core"), ("the", "core"), (None, "core"), ("The", "extended"), ("follow-up", "custom")],
        "word string, lexicon string",
    )
    assert sorted(r["word"] for r in stop_set(stop).collect()) == ["The", "follow-up", "the"]
    extended = extend_stop_words(stop, ["the", "sir"])
    assert extended.count() == 7
    assert extended.where("lexicon = 'custom' AND word = 'the'").count() == 1
    lex = load_lexicon(stop, "stop")
    assert lex.count() == 5 and lex.where("word IS NULL").count() == 1


def test_profile(f1):
    prof = {r["column_name"]: (r["data_type"], r["n_rows"], r["n_missing"]) for r in profile_table(f1).collect()}
    assert prof["ActivityOutcome"] == ("string", 10, 2)
    assert prof["ActivityDescription"] == ("string", 10, 1)
    assert prof["activity_id"] == ("bigint", 10, 0)
    assert list(prof)[0] == "activity_id"


def test_matrix_slice_fills_zeros(spark):
    cells = spark.createDataFrame(
        [("a", "x", 3.0), ("a", "y", 1.0), ("b", "z", 2.0)], "row_key string, col_key string, value double"
    )
    block = {(r["row_key"], r["col_key"]): r["value"] for r in M.matrix_slice(cells, 2, 2).collect()}
    assert block == {("a", "x"): 3.0, ("a", "z"): 0.0, ("b", "x"): 0.0, ("b", "z"): 2.0}
    named = {(r["row_key"], r["col_key"]): r["value"] for r in M.matrix_slice(cells, row_keys=["b"], col_keys=["x", "z", "q"]).collect()}
    assert named == {("b", "x"): 0.0, ("b", "z"): 2.0, ("b", "q"): 0.0}
    shape = M.matrix_shape(cells, "row_key", "col_key", "value").first()
    assert (shape["n_rows"], shape["n_cols"], shape["n_nonzero"]) == (2, 3, 3)
    assert shape["sparsity"] == pytest.approx(0.5)


def test_empty_input(spark, f1, f1_stop):
    empty = P.prepare_remarks(spark.createDataFrame([], f1.schema))
    assert empty.count() == 0
    assert Ph.top_bigrams(empty, f1_stop).count() == 0
    assert A.author_activity_report(empty).count() == 0



def test_chart_series(spark):
    scores = spark.createDataFrame([("rep_a", 2.0), ("rep_b", -1.5), ("rep_c", 2.0)], "author string, score double")
    rows = [tuple(r) for r in R.chart_series(scores, "author", "score").collect()]
    assert rows == [
        ("rep_a", 2.0, 1, "(2.0)", True),
        ("rep_c", 2.0, 2, "(2.0)", True),
        ("rep_b", -1.5, 3, "(-1.5)", False),
    ]


def test_cleaning_can_separate_instead_of_fuse(f1):
    spaced = {r["activity_id"]: r["text"] for r in P.prepare_remarks(f1, replacement=" ").collect()}
    assert spaced[2] == "Payment follow up on      "
    assert spaced[6] == "     "
    assert len(T.tokenize(P.prepare_remarks(f1, replacement=" ")).where("activity_id = 2").collect()) == 4


def test_sentiment_by_group(remarks, f1_valence):
    counts = Wt.term_counts(T.tokenize(remarks, keep=("outcome",)), "outcome")
    got = {r["outcome"]: (r["matched"], r["score"]) for r in S.group_scores(counts, f1_valence, "outcome").collect()}
    assert got["Won"] == (1, pytest.approx(2.0))
    assert got["Open"][0] == 5 and got["Open"][1] == pytest.approx((2 * 2 - 3 - 1 - 1) / 5)


def test_cleaning_keeps_ascii_letters_and_spaces_only(spark):
    kept = "".join(map(chr, range(65, 91))) + "".join(map(chr, range(97, 123)))
    every = "".join(map(chr, range(0x250))) + "٠ \U0001f600"
    cleaned = spark.createDataFrame([(every,)], "text string").select(clean_remark("text"), clean_remark("text", "")).first()
    assert cleaned[0] == cleaned[1] == " " + kept
    assert spark.createDataFrame([("a-- b",)], "text string").select(clean_remark("text", "_")).first()[0] == "a__ b"


def test_packed_windows_count_the_same_pairs(spark):
    texts = ["a b a c d a a b e f g a", "b a", "c c c c", "", "d e f g h i j k l m n d"]
    remarks = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = Counter()
    for words in map(str.split, texts):
        for i in range(len(words) - 3):
            expected.update(combinations_with_replacement(sorted(set(words[i : i + 4])), 2))
    packed = C.upper_pair_counts(T.context_windows(remarks, 4, keep=(), packed=True), 4)
    single = C.upper_pair_counts(T.context_windows(remarks, 4, keep=()))
    for pairs in packed, single:
        assert {(r.word1, r.word2): r.n for r in pairs.collect()} == expected
