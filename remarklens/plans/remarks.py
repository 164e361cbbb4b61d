"""Jobs over activities and prepared remarks: ingest, cleaning, tokens, lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.operators import authors as A
from remarklens.operators import prepare as P
from remarklens.operators import tokens as T
from remarklens.operators.profile import profile_table
from remarklens.operators.ranking import first_rows
from remarklens.plans import common
from remarklens.plans.sql import BASE, BIGRAMS, with_ctes
from remarklens.sources.lexicons import extend_stop_words, load_lexicon
from remarklens.sources.tables import CRM_COLUMNS, read_activities_csv, read_table

REMARK_COLUMNS = ("activity_id", "author", "purpose", "outcome", "text", "len")

# Words that sales and collection remarks use as filler, added to the stop list.
CRM_FILLER_WORDS = ("regarding", "kindly", "sir", "madam", "team", "update")


def ingest_activities(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read a CRM CSV export with the fixed schema and store it as a typed table."""
    typed = read_activities_csv(spark, csv_path)
    typed.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def prepare_remarks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop incomplete rows, clean remarks, drop empty ones and store the result."""
    prepared = common.remarks(spark, tables_dir).select(*REMARK_COLUMNS)
    return common.store(prepared, common.output_dir(spark, out_dir, "prepared-remarks"), "remarks")


PREPARE_REMARKS_SQL = with_ctes(BASE, query="SELECT activity_id, author, purpose, outcome, text, len FROM remarks")


def activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and missing cells of every activities column."""
    return profile_table(read_table(spark, tables_dir, "activities"))


def _profile_select(name: str, data_type: str) -> str:
    quoted = f'"{name}"'
    missing = f"{quoted} IS NULL"
    if data_type == "string":
        missing += f" OR {quoted} IN ('', 'NA')"
    return (
        f"SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {missing}) AS n_missing FROM activities"
    )


ACTIVITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(name, data_type)
    for name, data_type in [("activity_id", "bigint")]
    + [(c, "string") for c in CRM_COLUMNS]
    + [("activity_at", "timestamp"), ("logged_at", "timestamp")]
)


def flag_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity row with ``is_complete``: no CRM cell is missing."""
    acts = read_table(spark, tables_dir, "activities")
    return P.flag_complete(acts).select("activity_id", "logged_at", "is_complete")


FLAG_COMPLETE_SQL = "SELECT activity_id, logged_at, " + " AND ".join(
    f'coalesce("{c}" NOT IN (\'\', \'NA\'), false)' for c in CRM_COLUMNS
) + " AS is_complete FROM activities"


def filter_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared remarks of exactly the most active author."""
    prepared = common.remarks(spark, tables_dir)
    return P.filter_author(prepared, common.top_author(prepared)).select(*REMARK_COLUMNS)


FILTER_AUTHOR_SQL = with_ctes(
    BASE,
    query="SELECT activity_id, author, purpose, outcome, text, len FROM remarks "
    "WHERE author = (SELECT author FROM top_author)",
)


def filter_author_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared remarks whose author contains the most active author's name as a pattern."""
    prepared = common.remarks(spark, tables_dir)
    return P.filter_author_regex(prepared, common.top_author(prepared)).select(*REMARK_COLUMNS)


FILTER_AUTHOR_REGEX_SQL = with_ctes(
    BASE,
    query="SELECT activity_id, author, purpose, outcome, text, len FROM remarks "
    "WHERE regexp_matches(author, (SELECT author FROM top_author))",
)


def keep_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared remarks written by the 15 most active authors."""
    prepared = common.remarks(spark, tables_dir)
    top = A.top_authors(prepared, common.TOP_AUTHORS)
    return P.keep_authors(prepared, top).select(*REMARK_COLUMNS)


KEEP_TOP_AUTHORS_SQL = with_ctes(
    BASE,
    query="SELECT activity_id, author, purpose, outcome, text, len FROM remarks "
    "WHERE author IN (SELECT author FROM top_authors)",
)


def tokenize_remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of the prepared remarks."""
    return common.tokens(spark, tables_dir)


TOKENIZE_REMARKS_SQL = with_ctes(BASE, query="SELECT activity_id, logged_at, author, position, word FROM tokens")


def first_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first six token rows in source order.

    They stand in the six earliest remarks that hold a letter, or in remarks that
    tie with the sixth, so only those are tokenised.
    """
    place = F.struct("logged_at", "activity_id")
    lettered = common.remarks(spark, tables_dir).where(F.col("text").rlike("[A-Za-z]"))
    last = lettered.select(place.alias("place")).orderBy("place").limit(6).select(F.max("place")).scalar()
    toks = T.tokenize(lettered.where(place <= last), keep=("activity_id", "logged_at"))
    return first_rows(toks, ["logged_at", "activity_id", "position"], 6).select(
        "activity_id", "logged_at", "position", "word"
    )


FIRST_TOKENS_SQL = with_ctes(
    BASE,
    query="SELECT activity_id, logged_at, position, word FROM tokens "
    "ORDER BY logged_at, activity_id, position LIMIT 6",
)


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are not stop words."""
    return T.remove_stop_words(common.tokens(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))


REMOVE_STOP_WORDS_SQL = with_ctes(
    BASE,
    query="SELECT activity_id, logged_at, author, position, word FROM tokens "
    "WHERE word NOT IN (SELECT word FROM stop)",
)


def extend_stop_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop lexicon with the CRM filler words added under the label custom."""
    return extend_stop_words(common.lexicon(spark, tables_dir, "stop"), CRM_FILLER_WORDS)


EXTEND_STOP_WORDS_SQL = "SELECT word, lexicon FROM stop_lexicon UNION ALL " + " UNION ALL ".join(
    f"SELECT '{w}' AS word, 'custom' AS lexicon" for w in CRM_FILLER_WORDS
)


def load_lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four lexicons of the folder in the standard ``(kind, word, label, score)`` form."""
    out = None
    for kind in ("stop", "pos", "valence", "emotion"):
        part = load_lexicon(common.lexicon(spark, tables_dir, kind), kind)
        out = part if out is None else out.unionByName(part)
    return out


LOAD_LEXICON_SQL = """
SELECT 'stop' AS kind, word, lexicon AS label, CAST(NULL AS INTEGER) AS score FROM stop_lexicon
UNION ALL SELECT 'pos', word, pos, CAST(NULL AS INTEGER) FROM pos_lexicon
UNION ALL SELECT 'valence', word, CAST(score AS VARCHAR), CAST(score AS INTEGER) FROM valence_lexicon
UNION ALL SELECT 'emotion', word, sentiment, CAST(NULL AS INTEGER) FROM emotion_lexicon
"""


def bigram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of adjacent tokens within a remark, stop words included."""
    return T.ngrams(common.remarks(spark, tables_dir), 2)


BIGRAM_ROWS_SQL = with_ctes(BASE, BIGRAMS, query="SELECT activity_id, logged_at, start, word1, word2 FROM bigram_rows")


def trigram_rows_without_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three adjacent tokens with no stop word among them."""
    grams = T.ngrams(common.remarks(spark, tables_dir), 3)
    return T.remove_stop_ngrams(grams, common.lexicon(spark, tables_dir, "stop"), 3)


TRIGRAM_ROWS_WITHOUT_STOP_WORDS_SQL = with_ctes(
    BASE,
    query="""SELECT activity_id, logged_at, CAST(s AS INTEGER) AS start, t[s] AS word1, t[s + 1] AS word2, t[s + 2] AS word3
FROM (SELECT activity_id, logged_at, t, unnest(range(1, array_length(t) - 1)) AS s FROM tok_arr)
WHERE t[s] NOT IN (SELECT word FROM stop) AND t[s + 1] NOT IN (SELECT word FROM stop)
  AND t[s + 2] NOT IN (SELECT word FROM stop)""",
)


def tag_parts_of_speech(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop tokens with their dictionary tags, NULL when unknown."""
    toks = common.tokens(spark, tables_dir, keep=("activity_id", "logged_at"))
    content = T.remove_stop_words(toks, common.lexicon(spark, tables_dir, "stop"))
    return T.tag_parts_of_speech(content, common.lexicon(spark, tables_dir, "pos")).select(
        "activity_id", "logged_at", "position", "word", "pos"
    )


TAG_PARTS_OF_SPEECH_SQL = with_ctes(
    BASE,
    query="SELECT t.activity_id, t.logged_at, t.position, t.word, l.pos FROM tokens t "
    "LEFT JOIN pos_lexicon l ON l.word = t.word WHERE t.word NOT IN (SELECT word FROM stop)",
)


def author_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most active authors with remark count, exact median length and order."""
    return A.author_activity_report(common.remarks(spark, tables_dir), common.TOP_AUTHORS)


AUTHOR_ACTIVITY_REPORT_SQL = with_ctes(
    BASE,
    query="""SELECT author, n, median_len, CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS display_order
FROM (SELECT author, count(*) AS n, CAST(median(len) AS DOUBLE) AS median_len FROM remarks GROUP BY author
      ORDER BY n DESC, author LIMIT 15)""",
)


def approx_median_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median cleaned length and exact count for every author."""
    return A.approx_median_length(common.remarks(spark, tables_dir))

