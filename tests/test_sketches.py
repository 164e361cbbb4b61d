"""Approximate operators stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from remarklens.operators import authors as A
from remarklens.operators import phrases as Ph
from remarklens.operators import prepare as P
from remarklens.operators import tokens as T
from remarklens.operators import words as W
from remarklens.operators.sketches import approx_phrase_counts, approx_top_phrases
from remarklens.plans import common
from tests.conftest import activity_frame


def _check_top_phrase_bounds(exact: dict, approx: list, epsilon: float, k: int):
    total = sum(exact.values())
    for phrase, n_est in approx:
        true = exact.get(phrase, 0)
        assert true <= n_est <= true + epsilon * total
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[k - 1] if len(ranked) >= k else 0
    returned = {p for p, _ in approx}
    for phrase, true in exact.items():
        if true > kth + epsilon * total:
            assert phrase in returned
    assert len(approx) == min(k, len(exact))


def test_approx_top_bigrams_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prepared = common.remarks(spark, folder)
    stop = common.lexicon(spark, folder, "stop")
    exact = {
        f"{r['word1']} {r['word2']}": r["n"] for r in Ph.bigram_counts(prepared, stop).collect()
    }
    grams = Ph.content_ngrams(prepared, stop, 2, keep=()).repartition(8)
    approx = [(r["phrase"], r["n_est"]) for r in approx_top_phrases(grams, 2, 30, 0.001).collect()]
    _check_top_phrase_bounds(exact, approx, 0.001, 30)


def test_approx_phrases_with_one_hot_phrase(spark):
    # A third of all pairs are one phrase; the rest are spread thinly. Made up for the test.
    rows = [("hot", "key")] * 3000 + [(f"a{i % 400}", f"b{i % 997}") for i in range(6000)]
    grams = spark.createDataFrame(rows, "word1 string, word2 string").repartition(6)
    exact: dict[str, int] = {}
    for w1, w2 in rows:
        exact[f"{w1} {w2}"] = exact.get(f"{w1} {w2}", 0) + 1
    approx = [(r["phrase"], r["n_est"]) for r in approx_top_phrases(grams, 2, 5, 0.01).collect()]
    assert approx[0][0] == "hot key"
    _check_top_phrase_bounds(exact, approx, 0.01, 5)
    counts = approx_phrase_counts(grams, 2, 0.01, names=5)
    assert counts.count() <= 6 * (math.ceil(1 / 0.01) + 5)


def test_approx_median_rank_error(spark, data_root):
    prepared = common.remarks(spark, f"{data_root}/sf0.01")
    approx = {r["author"]: (r["n"], r["median_len"]) for r in A.approx_median_length(prepared).collect()}
    lengths: dict[str, list[int]] = {}
    for r in prepared.select("author", "len").collect():
        lengths.setdefault(r["author"], []).append(r["len"])
    for author, values in lengths.items():
        values.sort()
        n, med = approx[author]
        assert n == len(values)
        middle = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == med]
        assert ranks and min(abs(r - middle) for r in ranks) <= slack


def test_approx_distinct_words(spark, data_root):
    prepared = common.remarks(spark, f"{data_root}/sf0.01")
    toks = T.tokenize(prepared, keep=("author",))
    approx = {r["author"]: (r["n_tokens"], r["distinct_words"]) for r in W.approx_distinct_words_by_author(toks).collect()}
    exact = {r["author"]: (r["n"], r["d"]) for r in toks.groupBy("author").agg(F.count("*").alias("n"), F.count_distinct("word").alias("d")).collect()}
    assert set(approx) == set(exact)
    within = 0
    for author, (n, d) in exact.items():
        n_tokens, est = approx[author]
        assert n_tokens == n and est <= n_tokens
        within += abs(est - d) <= 0.05 * d
    assert within >= 0.95 * len(exact)


def test_stage_prefix(spark):
    base = ("acct", "Call", None, "Open", "East", "Sales", "rep_a", "Out")
    want = {
        "Stage: Demo - good demo": ("Demo", "good demo"),
        "STAGE: DEMO - good price": ("Demo", "good price"),
        "Stage: Proposal, - sent": ("Proposal", "sent"),
        "Stage:, Demo - shown": ("Demo", "shown"),
        "Stage: Closed Won - signed": ("Closed Won", "signed"),
        "Stage: Follow-up - called": ("Follow-up", "called"),
        "Stage:\r\nRecovery\n- paid": ("Recovery", "paid"),
        "Stage: Support -, on site": ("Support", "on site"),
        "Stage: - nothing named": ("", "Stage  nothing named"),
        "Stage: Demo": ("", "Stage Demo"),
        "no stage here": ("", "no stage here"),
    }
    texts = list(want)
    rows = [base[:2] + (t,) + base[3:] for t in texts]
    staged = P.stage_remarks(activity_frame(spark, rows))
    got = sorted((r["stage"], r["text"].strip()) for r in staged.collect())
    assert got == sorted(want.values())
