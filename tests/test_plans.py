"""Physical plans: pushed filters, pruned scans, broadcast lexicons, no Python in the text work."""

from __future__ import annotations

import pytest

from remarklens.plans import cooccurrence, phrases, remarks, sentiment, weights, words

PLAIN_JOBS = [
    phrases.top_bigrams,
    phrases.bigram_counts,
    phrases.phrases_by_purpose,
    words.parts_of_speech_words,
    words.emotion_words_report,
    remarks.author_activity_report,
    weights.tf_idf,
    sentiment.least_positive_authors,
    cooccurrence.cooccurrence_probabilities,
    cooccurrence.pmi_matrix,
]


@pytest.fixture
def plan_of(capsys):
    def plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return plan


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, plan_of, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_completeness(spark, data_root, plan_of):
    plan = plan_of(phrases.top_bigrams(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(AccountName)" in plan
    assert "activity_at" not in plan


def test_stop_words_are_broadcast(spark, data_root, plan_of):
    plan = plan_of(phrases.bigram_counts(spark, f"{data_root}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 2 and "LeftAnti" in plan


def test_per_group_top_k_is_cut_before_the_exchange(spark, data_root, plan_of):
    assert "WindowGroupLimit" in plan_of(phrases.phrases_by_purpose(spark, f"{data_root}/sf0.001"))


def test_global_top_k_keeps_only_k_rows_per_partition(spark, data_root, plan_of):
    plan = plan_of(phrases.top_bigrams(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_counts_combine_before_the_shuffle(spark, data_root, plan_of):
    # Formatted plans number operators from the leaves up, so the partial
    # aggregate's details come before those of the exchange it feeds.
    plan = plan_of(phrases.bigram_counts(spark, f"{data_root}/sf0.001"))
    partial = plan.index("partial_count")
    final_exchange = plan.index("hashpartitioning(word1")
    assert partial < final_exchange
