"""Lexicon sentiment and emotion over term counts.

Counts are aggregated before they meet a lexicon, so each join sees one row
per distinct (author, word) or word rather than one per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k, top_k_with_ties
from remarklens.sources.lexicons import bounded_broadcast, label_column


def _valence(valence_lexicon: DataFrame) -> DataFrame:
    label = label_column(valence_lexicon, "valence")
    return bounded_broadcast(valence_lexicon.select("word", F.col(label).cast("int").alias("score")))


def match_valence(term_counts: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """``(author, word, n, score)`` for counted words found in the lexicon."""
    return term_counts.join(_valence(valence_lexicon), "word", "inner").select("author", "word", "n", "score")


def author_scores(term_counts: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """``(author, score)``: count-weighted mean valence over matched words only."""
    matched = match_valence(term_counts, valence_lexicon)
    return matched.groupBy("author").agg(
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("score")
    )


def group_scores(counts: DataFrame, valence_lexicon: DataFrame, group_col: str) -> DataFrame:
    """``(group_col, matched, score)``: count-weighted mean valence per group.

    ``counts`` holds ``(group_col, word, n)``; ``matched`` is the number of
    token occurrences found in the lexicon. Groups with no match are absent.
    """
    matched = counts.join(_valence(valence_lexicon), "word", "inner")
    return matched.groupBy(group_col).agg(
        F.sum("n").cast("bigint").alias("matched"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("score"),
    )


def author_sentiment(term_counts: DataFrame, valence_lexicon: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """The ``k`` most positive (or, ascending, least positive) authors, ties kept."""
    return top_k_with_ties(author_scores(term_counts, valence_lexicon), "score", k, ascending=ascending)


def word_contributions(term_counts: DataFrame, valence_lexicon: DataFrame, k: int = 30, weighted: bool = False) -> DataFrame:
    """``(word, n_authors, contribution)``: the ``k`` words of largest absolute contribution.

    ``n_authors`` is the number of authors using the word. The contribution
    is the score once per such author, or with ``weighted`` the score times
    all occurrences. Ties are broken by word.
    """
    per_word = term_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_authors"), F.sum("n").alias("occurrences")
    )
    matched = per_word.join(_valence(valence_lexicon), "word", "inner")
    weight = F.col("occurrences") if weighted else F.col("n_authors")
    scored = matched.select("word", "n_authors", (F.col("score") * weight).cast("bigint").alias("contribution"))
    return top_k(scored, F.abs(F.col("contribution")), ["word"], k)


def emotion_words(word_counts: DataFrame, emotion_lexicon: DataFrame, emotions) -> DataFrame:
    """``(sentiment, word, n)`` for counted words carrying each listed emotion."""
    lex = bounded_broadcast(
        emotion_lexicon.select("word", "sentiment").where(F.col("sentiment").isin(*emotions)).distinct()
    )
    return word_counts.join(lex, "word", "inner").select("sentiment", "word", "n")


def author_emotion_profile(content_counts: DataFrame, emotion_lexicon: DataFrame) -> DataFrame:
    """Per author and emotion label: how much of the author's writing carries that emotion.

    ``content_counts`` is ``(author, word, n)`` over non-stop tokens. Output
    ``(author, sentiment, n, tokens, share)``: ``n`` is the occurrences of
    words with the label, ``tokens`` the author's non-stop tokens and
    ``share = n / tokens``. A word counts once per label even if the lexicon
    repeats the pair; labels an author never uses are absent.
    """
    lex = bounded_broadcast(emotion_lexicon.select("word", "sentiment").distinct())
    totals = content_counts.groupBy("author").agg(F.sum("n").cast("bigint").alias("tokens"))
    labelled = content_counts.join(lex, "word", "inner").groupBy("author", "sentiment").agg(
        F.sum("n").cast("bigint").alias("n")
    )
    return labelled.join(totals, "author", "inner").select(
        "author", "sentiment", "n", "tokens", (F.col("n") / F.col("tokens")).alias("share")
    )


def author_polarity_counts(term_counts: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """Per author: tokens, occurrences of positive and negative words, and their shares."""
    joined = term_counts.join(_valence(valence_lexicon), "word", "left")
    agg = joined.groupBy("author").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("score") > 0, F.col("n")).otherwise(0)).alias("positive"),
        F.sum(F.when(F.col("score") < 0, F.col("n")).otherwise(0)).alias("negative"),
    )
    return agg.select(
        "author",
        F.col("tokens").cast("bigint").alias("tokens"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("negative").cast("bigint").alias("negative"),
        F.try_divide(F.col("positive"), F.col("tokens")).cast("double").alias("positive_share"),
        F.try_divide(F.col("negative"), F.col("tokens")).cast("double").alias("negative_share"),
    )
