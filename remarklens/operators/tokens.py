"""Row generators: tokens, n-grams, context windows and stop-word removal.

Tokens are kept as an array column on the remark for as long as possible:
n-grams and windows are sliced from the array, so they never span two
remarks (or two repeated copies of one), and exploding happens once, at the
end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.functions.text import ngram_array, ngram_words, token_array
from remarklens.sources.lexicons import bounded_broadcast, stop_set


def _explode_positions(df: DataFrame, keep, array_col: str, out_col: str) -> DataFrame:
    """``(*keep, pos0, out_col)``: one row per array element, none for empty arrays.

    The outer generator is used on purpose: for a plain ``posexplode`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it, with the whole
    tokenising expression, below any repartition that spreads the remarks
    over the cluster, so the text work would run in the scan tasks. Empty
    arrays are dropped after the generator instead.
    """
    exploded = df.select(*keep, F.posexplode_outer(array_col).alias("pos0", out_col))
    return exploded.where(F.col("pos0").isNotNull())


def with_tokens(remarks: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add the remark's tokens as an array column."""
    return remarks.withColumn(out_col, token_array(text_col))


def tokenize(remarks: DataFrame, keep=("activity_id", "logged_at", "author")) -> DataFrame:
    """One row per token, ``(*keep, position, word)``, position counting from 1."""
    arr = remarks.select(*keep, token_array("text").alias("tokens"))
    return _explode_positions(arr, keep, "tokens", "word").select(
        *keep, (F.col("pos0") + 1).alias("position"), "word"
    )


def ngrams(remarks: DataFrame, n: int, keep=("activity_id", "logged_at")) -> DataFrame:
    """Every run of ``n`` adjacent tokens within a remark.

    Output ``(*keep, start, word1..wordN)``; a remark of ``L`` tokens gives
    ``max(L - n + 1, 0)`` rows and no word is ever NULL.
    """
    arr = remarks.select(*keep, token_array("text").alias("tokens"))
    grams = arr.select(*keep, ngram_array("tokens", n).alias("grams"))
    exploded = _explode_positions(grams, keep, "grams", "g")
    return exploded.select(*keep, (F.col("pos0") + 1).alias("start"), *ngram_words("g", n))


def context_windows(remarks: DataFrame, size: int = 8, keep=("activity_id", "logged_at"), packed: bool = False) -> DataFrame:
    """Every sliding window of ``size`` adjacent tokens, as ``(*keep, start, words)``.

    ``packed`` gives ``(*keep, words)`` with one row per remark: its words stand for
    all of its windows, each written once instead of ``size`` times.
    """
    arr = remarks.select(*keep, token_array("text").alias("tokens"))
    if packed:
        return arr.withColumnRenamed("tokens", "words")
    grams = arr.select(*keep, ngram_array("tokens", size).alias("grams"))
    exploded = _explode_positions(grams, keep, "grams", "g")
    words = F.array(*[F.col("g").getField(str(i)) for i in range(size)])
    return exploded.select(*keep, (F.col("pos0") + 1).alias("start"), words.alias("words"))


def window_tokens(windows: DataFrame, keep=("activity_id", "logged_at", "start")) -> DataFrame:
    """One row per word of each window, repeats kept."""
    return windows.select(*keep, F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())


def remove_stop_words(tokens: DataFrame, stop_lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """Tokens whose word is not a stop word; other columns unchanged.

    An anti join against the distinct stop set, broadcast after a size check.
    Positions keep their gaps.
    """
    stop = bounded_broadcast(stop_set(stop_lexicon).withColumnRenamed("word", word_col))
    return tokens.join(stop, word_col, "left_anti").select(*tokens.columns)


def remove_stop_ngrams(grams: DataFrame, stop_lexicon: DataFrame, n: int) -> DataFrame:
    """Drop n-grams in which any word is a stop word.

    The n-grams are formed before removal, so removal never creates new
    neighbours: a stop word between two words breaks the run.
    """
    stop = bounded_broadcast(stop_set(stop_lexicon))
    out = grams
    for i in range(1, n + 1):
        name = f"word{i}"
        out = out.join(stop.withColumnRenamed("word", name), name, "left_anti")
    return out.select(*grams.columns)


def tag_parts_of_speech(tokens: DataFrame, pos_lexicon: DataFrame) -> DataFrame:
    """Tokens with their dictionary tags: one row per lexicon row, NULL when unknown."""
    lex = bounded_broadcast(pos_lexicon.select("word", "pos"))
    return tokens.join(lex, "word", "left").select(*tokens.columns, "pos")
