"""Word lists (lexicons) that the text jobs take as arguments.

Four kinds are supported, each a two-column table keyed by ``word``:

* stop: ``(word, lexicon)`` - words to ignore and the list they come from;
* pos: ``(word, pos)`` - part-of-speech tags, one or more rows per word;
* valence: ``(word, score)`` - an integer valence per word (``value`` is
  accepted as the score column too);
* emotion: ``(word, sentiment)`` - emotion labels, one or more rows per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEXICON_KINDS = {
    "stop": "lexicon",
    "pos": "pos",
    "valence": "score",
    "emotion": "sentiment",
}

# Largest lexicon, in rows, that is shipped whole to every executor for a
# broadcast join; a larger one is joined by shuffling on the word instead.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Counting a lexicon is a cheap job; a table above ``max_rows`` is returned
    unmarked so that the planner picks a shuffle join for it.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def label_column(df: DataFrame, kind: str) -> str:
    if kind not in LEXICON_KINDS:
        raise ValueError(f"unknown lexicon kind {kind!r}; expected one of {sorted(LEXICON_KINDS)}")
    name = LEXICON_KINDS[kind]
    if kind == "valence" and name not in df.columns and "value" in df.columns:
        return "value"
    return name


def load_lexicon(df: DataFrame, kind: str) -> DataFrame:
    """A lexicon in the standard form ``(kind, word, label, score)``.

    Every input row is kept, repeats and NULL words included, with values
    unchanged. ``label`` is the second column as text; ``score`` is the
    valence as an integer for valence lexicons and NULL otherwise.
    """
    label = label_column(df, kind)
    score = F.col(label).cast("int") if kind == "valence" else F.lit(None).cast("int")
    return df.select(
        F.lit(kind).alias("kind"),
        F.col("word").cast("string").alias("word"),
        F.col(label).cast("string").alias("label"),
        score.alias("score"),
    )


def read_lexicon(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read a lexicon file and return it in its own two-column form."""
    df = spark.read.format(fmt).option("header", True).load(path)
    return df.select("word", label_column(df, kind))


def stop_set(stop_lexicon: DataFrame) -> DataFrame:
    """The distinct non-NULL stop words over all lists, as ``(word)``.

    Words are compared exactly with tokens, so entries with capitals or
    non-letters simply never match.
    """
    return stop_lexicon.select("word").where(F.col("word").isNotNull()).distinct()


def extend_stop_words(stop_lexicon: DataFrame, words, label: str = "custom") -> DataFrame:
    """Add the caller's words, labelled ``label``, to a stop lexicon.

    Every existing row is kept, NULL words and duplicates included, and one
    row is added per given word even when the same pair already exists.
    """
    spark = stop_lexicon.sparkSession
    extra = spark.createDataFrame([(w, label) for w in words], "word string, lexicon string")
    return stop_lexicon.select("word", "lexicon").unionByName(extra)
