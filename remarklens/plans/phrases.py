"""Jobs on phrases and the word graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remarklens.operators import graph as G
from remarklens.operators import phrases as Ph
from remarklens.operators import promises, word_links
from remarklens.operators.labels import suggest_labels
from remarklens.operators.prepare import stage_remarks
from remarklens.operators.sketches import approx_top_phrases
from remarklens.plans import common
from remarklens.plans.sql import BASE, BIGRAMS, COMPLETE, with_ctes
from remarklens.sources.tables import read_activities

# Seed names whose neighbourhood in the word graph is reported.
NEIGHBORHOOD_SEEDS = ("Payment Amount",)


def _inputs(spark: SparkSession, tables_dir: str):
    return common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop")


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ordered adjacent pairs with no stop word."""
    return Ph.bigram_counts(*_inputs(spark, tables_dir))


BIGRAM_COUNTS_SQL = with_ctes(BASE, BIGRAMS, query="SELECT word1, word2, n FROM bigram_counts")


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 most frequent two-word phrases with no stop word."""
    return Ph.top_bigrams(*_inputs(spark, tables_dir), 30)


TOP_BIGRAMS_SQL = with_ctes(
    BASE,
    BIGRAMS,
    query="""SELECT phrase, n, CAST(row_number() OVER (ORDER BY n DESC, phrase) AS INTEGER) AS display_order
FROM (SELECT word1 || ' ' || word2 AS phrase, n FROM bigram_counts ORDER BY n DESC, phrase LIMIT 30)""",
)


def top_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most frequent three-word phrases with no stop word."""
    return Ph.top_trigrams(*_inputs(spark, tables_dir), 25)


TOP_TRIGRAMS_SQL = with_ctes(
    BASE,
    query="""SELECT phrase, n, CAST(row_number() OVER (ORDER BY n DESC, phrase) AS INTEGER) AS display_order FROM (
  SELECT t[s] || ' ' || t[s + 1] || ' ' || t[s + 2] AS phrase, count(*) AS n
  FROM (SELECT t, unnest(range(1, array_length(t) - 1)) AS s FROM tok_arr)
  WHERE t[s] NOT IN (SELECT word FROM stop) AND t[s + 1] NOT IN (SELECT word FROM stop)
    AND t[s + 2] NOT IN (SELECT word FROM stop)
  GROUP BY phrase ORDER BY n DESC, phrase LIMIT 25)""",
)


def common_phrases_and_word_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges of the word graph (pairs written more than 75 times), with its report.

    The pair counts are stored once; from them the job stores the edges, the
    vertex list, and the top 30 two-word phrases, and from the remarks the top
    25 three-word phrases. It returns the edges.
    """
    out = common.output_dir(spark, out_dir, "word-graph")
    prepared, stop = _inputs(spark, tables_dir)
    counts = common.store(Ph.bigram_counts(prepared, stop), out, "bigram_counts")
    edges = common.store(G.word_graph_edges(counts, 75), out, "edges")
    common.store(G.word_graph_vertices(edges), out, "vertices")
    common.store(Ph.top_phrases_from_counts(counts, 2, 30), out, "top_bigrams")
    common.store(Ph.top_trigrams(prepared, stop, 25), out, "top_trigrams")
    return edges


COMMON_PHRASES_AND_WORD_GRAPH_SQL = with_ctes(
    BASE, BIGRAMS, query="SELECT word1 AS src, word2 AS dst, n FROM bigram_counts WHERE n > 75"
)


def word_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct words at either end of an edge of the word graph."""
    return G.word_graph_vertices(G.word_graph_edges(bigram_counts(spark, tables_dir), 75))


WORD_GRAPH_VERTICES_SQL = with_ctes(
    BASE,
    BIGRAMS,
    query="SELECT word1 AS word FROM bigram_counts WHERE n > 75 UNION SELECT word2 FROM bigram_counts WHERE n > 75",
)


def word_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair edges with count above 5 that start or end at a seed word."""
    return G.word_neighborhood(bigram_counts(spark, tables_dir), NEIGHBORHOOD_SEEDS, 5)


WORD_NEIGHBORHOOD_SQL = with_ctes(
    BASE,
    BIGRAMS,
    query="SELECT word1 AS src, word2 AS dst, n FROM bigram_counts WHERE n > 5 "
    "AND (word1 IN ('payment', 'amount') OR word2 IN ('payment', 'amount'))",
)


def phrases_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-wise phrases: per activity purpose, its 30 most frequent two-word phrases."""
    return Ph.phrases_by_group(*_inputs(spark, tables_dir), "purpose", 30)


def phrases_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-wise phrases: per activity outcome, its 30 most frequent two-word phrases."""
    return Ph.phrases_by_group(*_inputs(spark, tables_dir), "outcome", 30)


def _phrases_by_sql(group: str) -> str:
    return with_ctes(
        BASE,
        BIGRAMS,
        query=f"""SELECT {group}, phrase, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {group}, phrase, n, row_number() OVER (PARTITION BY {group} ORDER BY n DESC, phrase) AS rank
  FROM (SELECT {group}, word1 || ' ' || word2 AS phrase, count(*) AS n FROM content_bigrams GROUP BY {group}, phrase))
WHERE rank <= 30""",
    )


PHRASES_BY_PURPOSE_SQL = _phrases_by_sql("purpose")
PHRASES_BY_OUTCOME_SQL = _phrases_by_sql("outcome")


def phrases_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-wise phrases: per sales stage named at the start of a remark, its 30 most frequent phrases.

    Remarks that name no stage are a group of their own, with stage ''.
    """
    staged = stage_remarks(read_activities(spark, tables_dir))
    return Ph.phrases_by_group(staged, common.lexicon(spark, tables_dir, "stop"), "stage", 30)


# The stage is what stands between 'stage:' and the first hyphen after white space, if it is one to four words.
_STAGES = f"""
heads AS (
  SELECT activity_id, logged_at, ActivityOutcome AS outcome, ActivityDescription AS d,
         regexp_extract_all(regexp_extract(ActivityDescription, '(?is)^\\s*stage\\s*:(.*?)\\s-(?:[^a-z0-9]|$)', 1), '(?i)[a-z]+(?:-[a-z]+)*') AS w
  FROM activities WHERE {COMPLETE} AND regexp_matches(ActivityDescription, '[A-Za-z ]')
),
stages AS (
  SELECT activity_id, logged_at, outcome,
         CASE WHEN len(w) BETWEEN 1 AND 4 THEN array_to_string(list_transform(w, lambda x: upper(x[1]) || lower(x[2:])), ' ') ELSE '' END AS stage,
         CASE WHEN len(w) BETWEEN 1 AND 4 THEN regexp_replace(d, '(?is)^\\s*stage\\s*:.*?\\s-', '') ELSE d END AS rest
  FROM heads
),
stage_tokens AS (
  SELECT activity_id, logged_at, outcome, stage, regexp_extract_all(lower(regexp_replace(rest, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t FROM stages
),
stage_stop AS (
  SELECT DISTINCT word FROM stop_lexicon WHERE word IS NOT NULL
),
stage_phrases AS (
  SELECT stage, outcome, t[s] || ' ' || t[s + 1] AS phrase
  FROM (SELECT stage, outcome, t, unnest(range(1, array_length(t))) AS s FROM stage_tokens)
  WHERE t[s] NOT IN (SELECT word FROM stage_stop) AND t[s + 1] NOT IN (SELECT word FROM stage_stop)
)"""

PHRASES_BY_STAGE_SQL = with_ctes(
    _STAGES,
    query="""SELECT stage, phrase, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT stage, phrase, count(*) AS n, row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, phrase) AS rank
  FROM stage_phrases GROUP BY stage, phrase)
WHERE rank <= 30""",
)


def stage_status_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sales stage and outcome, the 30 phrases that set its remarks apart from all others."""
    groups = ("stage", "outcome")
    named = stage_remarks(read_activities(spark, tables_dir))
    counts = Ph.ngram_counts(named, common.lexicon(spark, tables_dir, "stop"), 2, groups)
    return Ph.distinctive_phrases(common.checkpointed(Ph.with_phrase(counts, 2)), groups, 30)


STAGE_STATUS_PHRASES_SQL = with_ctes(
    _STAGES,
    """counts AS (SELECT stage, outcome, phrase, count(*) AS a FROM stage_phrases GROUP BY ALL),
totals AS (
  SELECT *, sum(a) OVER (PARTITION BY stage, outcome) AS c, sum(a) OVER (PARTITION BY phrase) AS t, sum(a) OVER () AS m FROM counts
),
strengths AS (
  SELECT stage, outcome, phrase, a AS n,
         2 * (a * ln(a / (c * t / m)) + CASE WHEN t > a THEN (t - a) * ln((t - a) / ((m - c) * t / m)) ELSE 0 END) AS strength
  FROM totals WHERE a > c * t / m
)""",
    query="""SELECT stage, outcome, phrase, n, strength, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, outcome ORDER BY round(strength, 6) DESC, phrase) AS rank FROM strengths)
WHERE rank <= 30""",
)


def suggest_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every remark that names no sales stage, the stage its words fit best."""
    named = stage_remarks(read_activities(spark, tables_dir)).select("activity_id", "logged_at", "stage", "text")
    return suggest_labels(common.checkpointed(named), "stage")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wording without stop words that people write more than 75 times, at its full length."""
    return Ph.frequent_phrases(*_inputs(spark, tables_dir))


def stage_phrase_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales stage, the 30 most frequent wordings in which one word varies."""
    named = stage_remarks(read_activities(spark, tables_dir))
    return Ph.phrase_templates(named, common.lexicon(spark, tables_dir, "stop"), "stage", 30)


STAGE_PHRASE_TEMPLATES_SQL = with_ctes(
    _STAGES,
    """runs AS (SELECT stage, t[s] AS a, t[s + 1] AS b, t[s + 2] AS c, t[s + 3] AS d FROM (SELECT stage, t, unnest(range(1, array_length(t) - 2)) AS s FROM stage_tokens)),
gaps AS (
  SELECT stage, a || ' * ' || c || ' ' || d AS template, b AS filling, [a, c, d] AS rest FROM runs
  UNION ALL SELECT stage, a || ' ' || b || ' * ' || d, c, [a, b, d] FROM runs
  UNION ALL SELECT stage, a || ' ' || b || ' ' || c || ' *', d, [a, b, c] FROM runs
),
fillings AS (SELECT stage, template, filling, any_value(rest) AS rest, count(*) AS m FROM gaps GROUP BY stage, template, filling),
templates AS (SELECT stage, template, any_value(rest) AS rest, sum(m) AS n, count(*) AS n_words FROM fillings GROUP BY stage, template HAVING 2 * max(m) <= sum(m))""",
    query="""SELECT stage, template, CAST(n AS BIGINT) AS n, n_words, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY stage ORDER BY n DESC, template) AS rank FROM templates
  WHERE NOT list_has_all((SELECT list(word) FROM stage_stop), rest))
WHERE rank <= 30""",
)


def suggest_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales stage and word, the three words that staff most likely write next."""
    return Ph.likely_next_words(stage_remarks(read_activities(spark, tables_dir)), "stage")


SUGGEST_NEXT_WORDS_SQL = with_ctes(
    _STAGES,
    """pairs AS (
  SELECT stage, w, x, count(*) AS n FROM (SELECT stage, t[s] AS w, t[s + 1] AS x FROM (SELECT stage, t, unnest(range(1, array_length(t))) AS s FROM stage_tokens)) GROUP BY ALL
),
own AS (SELECT stage, w, sum(n) AS total, count(*) AS followers FROM pairs GROUP BY stage, w),
everywhere AS (SELECT w, x, sum(n) AS n, sum(sum(n)) OVER (PARTITION BY w) AS total FROM pairs GROUP BY w, x),
chances AS (
  SELECT o.stage, o.w, e.x, (coalesce(p.n, 0) + o.followers * e.n / e.total) / (o.total + o.followers) AS p
  FROM own o JOIN everywhere e USING (w) LEFT JOIN pairs p ON p.stage = o.stage AND p.w = o.w AND p.x = e.x
)""",
    query="""SELECT stage, w AS word, CAST(rank AS INTEGER) AS rank, x AS next_word, CAST(p AS DOUBLE) AS p FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, w ORDER BY round(p, 12) DESC, x) AS rank FROM chances)
WHERE rank <= 3""",
)


def approx_top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 30 most frequent two-word phrases, count error at most 0.001 of all pairs."""
    prepared, stop = _inputs(spark, tables_dir)
    pairs = Ph.content_ngrams(prepared, stop, 2, keep=())
    return approx_top_phrases(pairs, 2, k=30, epsilon=0.001)


def word_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of the word graph belong together."""
    return word_links.word_groups(G.word_graph_edges(common.checkpointed(bigram_counts(spark, tables_dir)), 75))


def kept_promise_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which phrases in remarks on promises to pay go with promises that are kept."""
    return promises.kept_promise_phrases(read_activities(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))


KEPT_PROMISE_PHRASES_SQL = with_ctes(
    BASE,
    f"""
answers AS (
  SELECT AccountName, activity_at, logged_at,
         lead(bool_or(ActivityOutcome = 'Paid')) OVER (PARTITION BY AccountName ORDER BY activity_at, logged_at) AS kept
  FROM activities WHERE ActivityOutcome IN ('Paid', 'Promise to Pay') GROUP BY AccountName, activity_at, logged_at
),
promises AS (
  SELECT kept, regexp_extract_all(lower(regexp_replace(ActivityDescription, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t
  FROM activities JOIN answers USING (AccountName, activity_at, logged_at)
  WHERE kept IS NOT NULL AND ActivityOutcome = 'Promise to Pay' AND {COMPLETE}
),
phrases AS (
  SELECT kept, unnest(list_distinct(list_transform(range(1, len(t)), lambda i: [t[i], t[i + 1]]))) AS p FROM promises
)""",
    query="""SELECT p[1] || ' ' || p[2] AS phrase, count(*) AS promises, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE kept) / count(*) AS kept_share
FROM phrases WHERE p[1] NOT IN (SELECT word FROM stop) AND p[2] NOT IN (SELECT word FROM stop) GROUP BY p""",
)
