"""Jobs on lexicon sentiment: author scores, word contributions, polarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.operators import prepare as P
from remarklens.operators import sentiment as S
from remarklens.operators.phrases import bigram_counts
from remarklens.operators.ranking import chart_series
from remarklens.operators.tokens import tokenize
from remarklens.operators.weights import term_counts
from remarklens.operators.word_links import spread_valence as spread_over_links
from remarklens.plans import common
from remarklens.plans.sql import BASE, WEIGHTS, with_ctes


def _counts(prepared: DataFrame) -> DataFrame:
    return term_counts(tokenize(prepared, keep=("author",)))


def _valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.lexicon(spark, tables_dir, "valence")


_SCORES = """,
scores AS (
  SELECT t.author, sum(v.score * t.n) / sum(t.n) AS score
  FROM term_counts t JOIN valence_lexicon v ON v.word = t.word GROUP BY t.author
)"""


def match_valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author word counts of valence words, with their scores."""
    return S.match_valence(_counts(common.remarks(spark, tables_dir)), _valence(spark, tables_dir))


MATCH_VALENCE_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="SELECT t.author, t.word, t.n, v.score FROM term_counts t JOIN valence_lexicon v ON v.word = t.word",
)


def author_sentiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most positive authors by mean valence, ties kept, with word contributions.

    The author-word counts are stored once; the word contributions are
    stored beside the report and the report is returned.
    """
    out = common.output_dir(spark, out_dir, "sentiment-report")
    counts = common.store(_counts(common.remarks(spark, tables_dir)), out, "term_counts")
    valence = _valence(spark, tables_dir)
    common.store(S.word_contributions(counts, valence, 30), out, "word_contributions")
    return common.store(S.author_sentiment(counts, valence, 10), out, "author_sentiment")


AUTHOR_SENTIMENT_REPORT_SQL = with_ctes(
    BASE,
    WEIGHTS + _SCORES,
    query="SELECT author, score FROM (SELECT author, score, rank() OVER (ORDER BY round(score, 12) DESC) AS r "
    "FROM scores) WHERE r <= 10",
)


def sentiment_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind two bar charts: the most positive authors, and valence words by contribution."""
    counts = common.checkpointed(_counts(common.remarks(spark, tables_dir)))
    valence = _valence(spark, tables_dir)
    bars = {
        "authors": chart_series(S.author_sentiment(counts, valence, 10), "author", "score"),
        "words": chart_series(S.word_contributions(counts, valence, 30), "word", "contribution"),
    }
    both = [d.select(F.lit(c).alias("chart"), "label", F.col("value").cast("double").alias("value"), "display_order", "is_positive") for c, d in bars.items()]
    return both[0].unionAll(both[1])


def least_positive_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with the lowest mean valence, ties kept."""
    counts = common.checkpointed(_counts(common.remarks(spark, tables_dir)))
    return S.author_sentiment(counts, _valence(spark, tables_dir), 10, ascending=True)


LEAST_POSITIVE_AUTHORS_SQL = with_ctes(
    BASE,
    WEIGHTS + _SCORES,
    query="SELECT author, score FROM (SELECT author, score, rank() OVER (ORDER BY round(score, 12) ASC) AS r "
    "FROM scores) WHERE r <= 10",
)


def _contributions_sql(weighted: bool, where: str = "") -> str:
    weight = "sum(t.n)" if weighted else "count(*)"
    return with_ctes(
        BASE,
        WEIGHTS,
        query=f"""SELECT word, n_authors, contribution FROM (
  SELECT t.word, count(*) AS n_authors, CAST(min(v.score) * {weight} AS BIGINT) AS contribution
  FROM term_counts t JOIN valence_lexicon v ON v.word = t.word {where} GROUP BY t.word)
ORDER BY abs(contribution) DESC, word LIMIT 30""",
    )


def word_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence words by contribution counted once per author; top 30 by absolute value."""
    return S.word_contributions(_counts(common.remarks(spark, tables_dir)), _valence(spark, tables_dir), 30)


WORD_CONTRIBUTIONS_SQL = _contributions_sql(False)

SENTIMENT_CHARTS_SQL = f"""
SELECT chart, label, value, CAST(row_number() OVER (PARTITION BY chart ORDER BY round(value, 12) DESC, label) AS INTEGER) AS display_order,
       value > 0 AS is_positive
FROM (SELECT 'authors' AS chart, author AS label, CAST(score AS DOUBLE) AS value FROM ({AUTHOR_SENTIMENT_REPORT_SQL})
      UNION ALL SELECT 'words', word, CAST(contribution AS DOUBLE) FROM ({WORD_CONTRIBUTIONS_SQL}))"""


def word_contributions_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence words by score times occurrences; top 30 by absolute value."""
    return S.word_contributions(
        _counts(common.remarks(spark, tables_dir)), _valence(spark, tables_dir), 30, weighted=True
    )


WORD_CONTRIBUTIONS_WEIGHTED_SQL = _contributions_sql(True)


def word_contributions_for_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence words of the most active author by absolute score; top 30."""
    prepared = common.remarks(spark, tables_dir)
    mine = P.filter_author(prepared, common.top_author(prepared))
    return S.word_contributions(_counts(mine), _valence(spark, tables_dir), 30)


WORD_CONTRIBUTIONS_FOR_AUTHOR_SQL = _contributions_sql(False, "WHERE t.author = (SELECT author FROM top_author)")


def author_polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: occurrences of positive and negative valence words and their shares."""
    return S.author_polarity_counts(_counts(common.remarks(spark, tables_dir)), _valence(spark, tables_dir))


AUTHOR_POLARITY_COUNTS_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="""SELECT author, tokens, positive, negative, positive / tokens AS positive_share,
       negative / tokens AS negative_share FROM (
  SELECT t.author, CAST(sum(t.n) AS BIGINT) AS tokens,
         CAST(coalesce(sum(t.n) FILTER (WHERE v.score > 0), 0) AS BIGINT) AS positive,
         CAST(coalesce(sum(t.n) FILTER (WHERE v.score < 0), 0) AS BIGINT) AS negative
  FROM term_counts t LEFT JOIN valence_lexicon v ON v.word = t.word GROUP BY t.author)""",
)


def sentiment_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valence of the remarks behind each activity outcome (status), stop words included."""
    counts = term_counts(tokenize(common.remarks(spark, tables_dir), keep=("outcome",)), "outcome")
    return S.group_scores(counts, _valence(spark, tables_dir), "outcome")


SENTIMENT_BY_OUTCOME_SQL = with_ctes(
    BASE,
    query="""SELECT t.outcome, CAST(count(*) AS BIGINT) AS matched, avg(v.score) AS score
FROM tokens t JOIN valence_lexicon v ON v.word = t.word GROUP BY t.outcome""",
)


def spread_valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence of every word in a phrase, from its own score and the words written next to it."""
    counts = bigram_counts(common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))
    return spread_over_links(counts, _valence(spark, tables_dir))
