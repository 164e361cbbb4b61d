"""Shared pieces of the reference SQL that states what the jobs return.

The statements are written for DuckDB over views named after the tables
(``activities``, ``stop_lexicon``, ...). They are used as independent checks
of the Spark jobs: each job module keeps its statement beside its code.
"""

from __future__ import annotations

_CRM = (
    "AccountName",
    "ActivityName",
    "ActivityDescription",
    "ActivityOutcome",
    "EventLocation",
    "ActivityPurpose",
    '"User"',
    "ActivityDirectionName",
)

# Every CRM cell present: not NULL, not empty, not the text NA.
COMPLETE = " AND ".join(f"{c} IS NOT NULL AND {c} NOT IN ('', 'NA')" for c in _CRM)

# Prepared remarks, their token arrays, the tokens, and the stop set.
BASE = f"""
prepared AS (
  SELECT activity_id, logged_at, "User" AS author, ActivityPurpose AS purpose,
         ActivityOutcome AS outcome,
         regexp_replace(ActivityDescription, '[^A-Za-z ]', '', 'g') AS text
  FROM activities
  WHERE {COMPLETE}
),
remarks AS (
  SELECT *, CAST(length(text) AS INTEGER) AS len FROM prepared WHERE text <> ''
),
tok_arr AS (
  SELECT activity_id, logged_at, author, purpose, outcome,
         regexp_extract_all(lower(text), '[a-z]+') AS t
  FROM remarks
),
tokens AS (
  SELECT activity_id, logged_at, author, purpose, outcome,
         CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
  FROM tok_arr
),
stop AS (
  SELECT DISTINCT word FROM stop_lexicon WHERE word IS NOT NULL
),
top_author AS (
  SELECT author FROM remarks GROUP BY author ORDER BY count(*) DESC, author LIMIT 1
),
top_authors AS (
  SELECT author FROM remarks GROUP BY author ORDER BY count(*) DESC, author LIMIT 15
)"""

BIGRAMS = """
bigram_rows AS (
  SELECT activity_id, logged_at, purpose, outcome, CAST(s AS INTEGER) AS start,
         t[s] AS word1, t[s + 1] AS word2
  FROM (SELECT activity_id, logged_at, purpose, outcome, t,
               unnest(range(1, array_length(t))) AS s FROM tok_arr)
),
content_bigrams AS (
  SELECT * FROM bigram_rows
  WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop)
),
bigram_counts AS (
  SELECT word1, word2, count(*) AS n FROM content_bigrams GROUP BY word1, word2
)"""

WEIGHTS = """
term_counts AS (
  SELECT author, word, count(*) AS n FROM tokens GROUP BY author, word
),
with_totals AS (
  SELECT author, word, n, CAST(sum(n) OVER (PARTITION BY author) AS BIGINT) AS total
  FROM term_counts
),
tf_idf AS (
  SELECT author, word, n, total, n / total AS tf,
         ln((SELECT count(DISTINCT author) FROM term_counts) / count(*) OVER (PARTITION BY word)) AS idf,
         n / total * ln((SELECT count(DISTINCT author) FROM term_counts) / count(*) OVER (PARTITION BY word)) AS tf_idf
  FROM with_totals
),
dtm AS (
  SELECT author AS row_key, word AS col_key, tf_idf AS value
  FROM tf_idf WHERE author IN (SELECT author FROM top_authors) AND tf_idf <> 0
)"""

WINDOWS = """
windows AS (
  SELECT activity_id, logged_at, CAST(s AS INTEGER) AS start, t[s:s + 7] AS words
  FROM (SELECT activity_id, logged_at, t, unnest(range(1, array_length(t) - 6)) AS s FROM tok_arr)
),
window_sets AS (
  SELECT row_number() OVER () AS wid, list_distinct(words) AS d FROM windows
),
window_words AS (
  SELECT wid, unnest(d) AS word FROM window_sets
),
pair_counts AS (
  SELECT a.word AS word1, b.word AS word2, count(*) AS n
  FROM window_words a JOIN window_words b USING (wid)
  GROUP BY a.word, b.word
),
cooccurrence AS (
  SELECT word1, word2, n, n / sum(n) OVER () AS p FROM pair_counts
),
unigrams AS (
  SELECT word, count(*) AS n, count(*) / sum(count(*)) OVER () AS p FROM tokens GROUP BY word
),
normalized AS (
  SELECT c.word1, c.word2, c.n, c.p, u1.p AS p1, u2.p AS p2, c.p / u1.p / u2.p AS p_together
  FROM cooccurrence c
  LEFT JOIN unigrams u1 ON u1.word = c.word1
  LEFT JOIN unigrams u2 ON u2.word = c.word2
  WHERE c.n > 20
),
pmi AS (
  SELECT word1, word2, log10(p_together) AS pmi FROM normalized
)"""


def with_ctes(*parts: str, query: str) -> str:
    return "WITH " + ",".join(parts) + "\n" + query
