"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from remarklens.plans import cooccurrence as Co
from remarklens.plans import phrases as Ph
from remarklens.plans import remarks as R
from remarklens.plans import sentiment as Se
from remarklens.plans import weights as We
from remarklens.plans import words as Wo
from tests.conftest import TABLES

JOBS = {
    "prepare_remarks": (R.prepare_remarks, R.PREPARE_REMARKS_SQL),
    "activity_profile": (R.activity_profile, R.ACTIVITY_PROFILE_SQL),
    "flag_complete": (R.flag_complete, R.FLAG_COMPLETE_SQL),
    "filter_author": (R.filter_author, R.FILTER_AUTHOR_SQL),
    "filter_author_regex": (R.filter_author_regex, R.FILTER_AUTHOR_REGEX_SQL),
    "keep_top_authors": (R.keep_top_authors, R.KEEP_TOP_AUTHORS_SQL),
    "tokenize_remarks": (R.tokenize_remarks, R.TOKENIZE_REMARKS_SQL),
    "first_tokens": (R.first_tokens, R.FIRST_TOKENS_SQL),
    "remove_stop_words": (R.remove_stop_words, R.REMOVE_STOP_WORDS_SQL),
    "extend_stop_words": (R.extend_stop_words_job, R.EXTEND_STOP_WORDS_SQL),
    "load_lexicon": (R.load_lexicons, R.LOAD_LEXICON_SQL),
    "bigram_rows": (R.bigram_rows, R.BIGRAM_ROWS_SQL),
    "trigram_rows_without_stop_words": (R.trigram_rows_without_stop_words, R.TRIGRAM_ROWS_WITHOUT_STOP_WORDS_SQL),
    "tag_parts_of_speech": (R.tag_parts_of_speech, R.TAG_PARTS_OF_SPEECH_SQL),
    "author_activity_report": (R.author_activity_report, R.AUTHOR_ACTIVITY_REPORT_SQL),
    "common_words_report": (Wo.common_words_report, Wo.COMMON_WORDS_REPORT_SQL),
    "word_cloud_weights": (Wo.word_cloud_weights, Wo.WORD_CLOUD_WEIGHTS_SQL),
    "top_words_for_author": (Wo.top_words_for_author, Wo.TOP_WORDS_FOR_AUTHOR_SQL),
    "top_words_by_purpose": (Wo.top_words_by_purpose, Wo.TOP_WORDS_BY_PURPOSE_SQL),
    "parts_of_speech_words": (Wo.parts_of_speech_words, Wo.PARTS_OF_SPEECH_WORDS_SQL),
    "emotion_words_report": (Wo.emotion_words_report, Wo.EMOTION_WORDS_REPORT_SQL),
    "emotion_words_for_author": (Wo.emotion_words_for_author, Wo.EMOTION_WORDS_FOR_AUTHOR_SQL),
    "author_emotion_profile": (Wo.author_emotion_profile, Wo.AUTHOR_EMOTION_PROFILE_SQL),
    "bigram_counts": (Ph.bigram_counts, Ph.BIGRAM_COUNTS_SQL),
    "top_bigrams": (Ph.top_bigrams, Ph.TOP_BIGRAMS_SQL),
    "top_trigrams": (Ph.top_trigrams, Ph.TOP_TRIGRAMS_SQL),
    "common_phrases_and_word_graph": (Ph.common_phrases_and_word_graph, Ph.COMMON_PHRASES_AND_WORD_GRAPH_SQL),
    "word_graph_vertices": (Ph.word_graph_vertices, Ph.WORD_GRAPH_VERTICES_SQL),
    "word_neighborhood": (Ph.word_neighborhood, Ph.WORD_NEIGHBORHOOD_SQL),
    "phrases_by_purpose": (Ph.phrases_by_purpose, Ph.PHRASES_BY_PURPOSE_SQL),
    "phrases_by_outcome": (Ph.phrases_by_outcome, Ph.PHRASES_BY_OUTCOME_SQL),
    "phrases_by_stage": (Ph.phrases_by_stage, Ph.PHRASES_BY_STAGE_SQL),
    "stage_status_phrases": (Ph.stage_status_phrases, Ph.STAGE_STATUS_PHRASES_SQL),
    "stage_phrase_templates": (Ph.stage_phrase_templates, Ph.STAGE_PHRASE_TEMPLATES_SQL),
    "suggest_next_words": (Ph.suggest_next_words, Ph.SUGGEST_NEXT_WORDS_SQL),
    "kept_promise_phrases": (Ph.kept_promise_phrases, Ph.KEPT_PROMISE_PHRASES_SQL),
    "sentiment_charts": (Se.sentiment_charts, Se.SENTIMENT_CHARTS_SQL),
    "parts_of_speech_word_clouds": (Wo.parts_of_speech_word_clouds, Wo.PARTS_OF_SPEECH_WORD_CLOUDS_SQL),
    "similar_authors": (We.similar_authors, We.SIMILAR_AUTHORS_SQL),
    "term_counts": (We.term_counts, We.TERM_COUNTS_SQL),
    "with_author_totals": (We.with_author_totals, We.WITH_AUTHOR_TOTALS_SQL),
    "tf_idf": (We.tf_idf, We.TF_IDF_SQL),
    "tf_idf_by_report": (We.tf_idf_by_report, We.TF_IDF_BY_REPORT_SQL),
    "top_tf_idf_terms": (We.top_tf_idf_terms, We.TOP_TF_IDF_TERMS_SQL),
    "document_term_matrix": (We.document_term_matrix, We.DOCUMENT_TERM_MATRIX_SQL),
    "matrix_slice": (We.matrix_slice, We.MATRIX_SLICE_SQL),
    "dtm_shape": (We.dtm_shape, We.DTM_SHAPE_SQL),
    "author_vocabulary_comparison": (We.author_vocabulary_comparison, We.AUTHOR_VOCABULARY_COMPARISON_SQL),
    "author_similarity_all": (We.author_similarity_all, We.AUTHOR_SIMILARITY_ALL_SQL),
    "unigram_probabilities": (Co.unigram_probabilities, Co.UNIGRAM_PROBABILITIES_SQL),
    "context_windows": (Co.context_windows, Co.CONTEXT_WINDOWS_SQL),
    "window_tokens": (Co.window_tokens, Co.WINDOW_TOKENS_SQL),
    "cooccurrence_probabilities": (Co.cooccurrence_probabilities, Co.COOCCURRENCE_PROBABILITIES_SQL),
    "normalized_cooccurrence": (Co.normalized_cooccurrence, Co.NORMALIZED_COOCCURRENCE_SQL),
    "pmi_matrix": (Co.pmi_matrix, Co.PMI_MATRIX_SQL),
    "pmi_matrix_shape": (Co.pmi_matrix_shape, Co.PMI_MATRIX_SHAPE_SQL),
    "match_valence": (Se.match_valence, Se.MATCH_VALENCE_SQL),
    "author_sentiment_report": (Se.author_sentiment_report, Se.AUTHOR_SENTIMENT_REPORT_SQL),
    "least_positive_authors": (Se.least_positive_authors, Se.LEAST_POSITIVE_AUTHORS_SQL),
    "word_contributions": (Se.word_contributions, Se.WORD_CONTRIBUTIONS_SQL),
    "word_contributions_weighted": (Se.word_contributions_weighted, Se.WORD_CONTRIBUTIONS_WEIGHTED_SQL),
    "word_contributions_for_author": (Se.word_contributions_for_author, Se.WORD_CONTRIBUTIONS_FOR_AUTHOR_SQL),
    "author_polarity_counts": (Se.author_polarity_counts, Se.AUTHOR_POLARITY_COUNTS_SQL),
    "sentiment_by_outcome": (Se.sentiment_by_outcome, Se.SENTIMENT_BY_OUTCOME_SQL),
}

# Jobs whose inputs the odd tables (NULLs, repeated rows, repeated keys) stress most.
ODD_JOBS = [
    "prepare_remarks",
    "activity_profile",
    "flag_complete",
    "load_lexicon",
    "extend_stop_words",
    "remove_stop_words",
    "tag_parts_of_speech",
    "parts_of_speech_words",
    "emotion_words_report",
    "author_emotion_profile",
    "tf_idf_by_report",
    "tf_idf",
    "author_vocabulary_comparison",
    "author_similarity_all",
    "author_sentiment_report",
    "word_contributions",
    "cooccurrence_probabilities",
    "pmi_matrix",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    normalised = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normalised, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder: str, name: str):
    job, sql = JOBS[name]
    df = job(spark, folder)
    con = _duck(folder)
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    expected = _sorted(ref.fetchall())
    assert list(df.columns) == cols
    assert _sorted(df.collect()) == expected


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
