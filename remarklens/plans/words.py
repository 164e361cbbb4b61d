"""Jobs on word frequencies: common words, clouds, parts of speech, emotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.operators import prepare as P
from remarklens.operators import sentiment as S
from remarklens.operators import words as W
from remarklens.operators.ranking import top_k
from remarklens.operators.tokens import tokenize
from remarklens.plans import common
from remarklens.plans.sql import BASE, with_ctes

# Tags of the part-of-speech report, exactly as the lexicon spells them.
REPORT_TAGS = ("Adjective", "Verb (transitive)", "Verb (intransitive)")
# Emotions of the emotion report, exactly as the lexicon spells them.
REPORT_EMOTIONS = ("trust", "anger", "joy", "disgust")

_CONTENT_COUNTS = """,
content_counts AS (
  SELECT word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stop) GROUP BY word
)"""


def common_words_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 most frequent non-stop words, ranked for a bar chart.

    The per-word counts are stored once; the bar chart (returned) and the
    word-cloud weights (stored as ``word_cloud``) are both cut from them.
    """
    out = common.output_dir(spark, out_dir, "common-words")
    counts = W.content_word_counts(common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))
    stored = common.store(counts, out, "word_counts")
    common.store(W.word_cloud_weights(stored), out, "word_cloud")
    chart = top_k(stored, "n", ["word"], 20, order_col="display_order")
    return common.store(chart.withColumn("display_order", F.col("display_order").cast("int")), out, "common_words")


COMMON_WORDS_REPORT_SQL = with_ctes(
    BASE + _CONTENT_COUNTS,
    query="SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS display_order "
    "FROM content_counts ORDER BY n DESC, word LIMIT 20",
)


def word_cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of a word cloud with their counts and relative sizes."""
    counts = W.content_word_counts(common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))
    return W.word_cloud_weights(counts)


WORD_CLOUD_WEIGHTS_SQL = with_ctes(
    BASE + _CONTENT_COUNTS,
    query="""SELECT word, n, n / max(n) OVER () AS weight FROM (
  SELECT word, n, o FROM (
    SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS o, max(n) OVER () AS m
    FROM (SELECT * FROM content_counts ORDER BY n DESC, word LIMIT 50))
  WHERE n >= 3 OR m < 3 ORDER BY o LIMIT 30)""",
)


def top_words_for_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent non-stop words of authors matching the top author's name."""
    prepared = common.remarks(spark, tables_dir)
    chosen = P.filter_author_regex(prepared, common.top_author(prepared))
    return W.top_words(chosen, common.lexicon(spark, tables_dir, "stop"), 20, order_col=None)


TOP_WORDS_FOR_AUTHOR_SQL = with_ctes(
    BASE,
    query="SELECT word, count(*) AS n FROM tokens WHERE regexp_matches(author, (SELECT author FROM top_author)) "
    "AND word NOT IN (SELECT word FROM stop) GROUP BY word ORDER BY n DESC, word LIMIT 20",
)


def top_words_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each activity purpose, its 20 most frequent non-stop words."""
    return W.top_words_by_group(
        common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"), "purpose", 20
    )


TOP_WORDS_BY_PURPOSE_SQL = with_ctes(
    BASE,
    query="""SELECT purpose, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT purpose, word, n, row_number() OVER (PARTITION BY purpose ORDER BY n DESC, word) AS rank
  FROM (SELECT purpose, word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stop)
        GROUP BY purpose, word))
WHERE rank <= 20""",
)


def parts_of_speech_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, the 50 most frequent non-stop words carrying it."""
    return W.pos_word_counts(
        common.remarks(spark, tables_dir),
        common.lexicon(spark, tables_dir, "stop"),
        common.lexicon(spark, tables_dir, "pos"),
        REPORT_TAGS,
        50,
    )


PARTS_OF_SPEECH_WORDS_SQL = with_ctes(
    BASE + _CONTENT_COUNTS,
    query="""SELECT pos, word, n FROM (
  SELECT pos, word, n, row_number() OVER (PARTITION BY pos ORDER BY n DESC, word) AS r FROM (
    SELECT l.pos, c.word, CAST(sum(c.n) AS BIGINT) AS n FROM content_counts c JOIN pos_lexicon l ON l.word = c.word
    WHERE l.pos IN ('Adjective', 'Verb (transitive)', 'Verb (intransitive)') GROUP BY l.pos, c.word))
WHERE r <= 50""",
)


def parts_of_speech_word_clouds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the word clouds of adjectives and verbs: the words of each tag with their relative sizes."""
    return W.cloud_weights_by_tag(common.checkpointed(parts_of_speech_words(spark, tables_dir)))


PARTS_OF_SPEECH_WORD_CLOUDS_SQL = f"""
SELECT pos, word, n, n / top AS weight
FROM (SELECT *, max(n) OVER (PARTITION BY pos) AS top FROM ({PARTS_OF_SPEECH_WORDS_SQL}))
WHERE n >= 3 OR top < 3"""


def emotion_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For trust, anger, joy and disgust, every non-stop word carrying it, with counts."""
    counts = W.content_word_counts(common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))
    return S.emotion_words(counts, common.lexicon(spark, tables_dir, "emotion"), REPORT_EMOTIONS)


EMOTION_WORDS_REPORT_SQL = with_ctes(
    BASE + _CONTENT_COUNTS,
    query="SELECT e.sentiment, c.word, c.n FROM content_counts c JOIN (SELECT DISTINCT word, sentiment FROM emotion_lexicon) e ON e.word = c.word "
    "WHERE e.sentiment IN ('trust', 'anger', 'joy', 'disgust')",
)


def author_emotion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author's use of each emotion label: occurrences and share of their non-stop tokens.

    Who writes most about trust, anger or joy, and who leans positive or
    negative, over all authors at once.
    """
    counts = W.content_word_counts(
        common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"), ("author",)
    )
    return S.author_emotion_profile(counts, common.lexicon(spark, tables_dir, "emotion"))


AUTHOR_EMOTION_PROFILE_SQL = with_ctes(
    BASE,
    """author_content AS (
  SELECT author, word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stop) GROUP BY author, word
),
author_tokens AS (SELECT author, sum(n) AS tokens FROM author_content GROUP BY author)""",
    query="""SELECT c.author, e.sentiment, CAST(sum(c.n) AS BIGINT) AS n, CAST(t.tokens AS BIGINT) AS tokens,
       sum(c.n) / t.tokens AS share
FROM author_content c
JOIN (SELECT DISTINCT word, sentiment FROM emotion_lexicon) e ON e.word = c.word
JOIN author_tokens t ON t.author = c.author
GROUP BY c.author, e.sentiment, t.tokens""",
)


def emotion_words_for_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop words of the most active author that carry the anger label."""
    prepared = common.remarks(spark, tables_dir)
    mine = P.filter_author(prepared, common.top_author(prepared))
    counts = W.content_word_counts(mine, common.lexicon(spark, tables_dir, "stop"))
    return S.emotion_words(counts, common.lexicon(spark, tables_dir, "emotion"), ["anger"]).select("word", "n")


EMOTION_WORDS_FOR_AUTHOR_SQL = with_ctes(
    BASE,
    query="""SELECT t.word, count(*) AS n FROM tokens t JOIN (SELECT DISTINCT word, sentiment FROM emotion_lexicon) e ON e.word = t.word
WHERE e.sentiment = 'anger' AND t.author = (SELECT author FROM top_author)
  AND t.word NOT IN (SELECT word FROM stop)
GROUP BY t.word""",
)


def approx_distinct_words_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary size and exact token count of every author."""
    toks = tokenize(common.remarks(spark, tables_dir), keep=("author",))
    return W.approx_distinct_words_by_author(toks)
