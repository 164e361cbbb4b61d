"""Term weighting: term counts, author totals and tf-idf.

A document is all text by one author (or any other grouping column). The
inverse document frequency is the unsmoothed natural log of D / df, so a
word used by every document weighs 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.functions.text import clean_word, is_missing
from remarklens.operators.ranking import top_k_with_ties
from remarklens.operators.prepare import keep_authors


def term_counts(tokens: DataFrame, doc_col: str = "author") -> DataFrame:
    """``(doc_col, word, n)``: occurrences of each word per document, stop words included."""
    return tokens.groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))


def with_totals(counts: DataFrame, doc_col: str = "author") -> DataFrame:
    """Add ``total``: the sum of ``n`` over the document's rows.

    The totals hold one row per document; AQE broadcasts them when their
    measured size is small and otherwise joins by shuffling on the document.
    """
    totals = counts.groupBy(doc_col).agg(F.sum("n").alias("total"))
    return counts.join(totals, doc_col, "inner").select(doc_col, "word", "n", "total")


def tf_idf(counts_with_totals: DataFrame, doc_col: str = "author") -> DataFrame:
    """``(doc_col, word, n, total, tf, idf, tf_idf)`` over all documents.

    ``D`` (documents with at least one word) is a scalar subquery; document
    frequencies are one aggregation on the word joined back.
    """
    df = counts_with_totals
    n_docs = df.select(F.count_distinct(doc_col)).scalar()
    doc_freq = df.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    out = df.join(doc_freq, "word", "inner")
    tf = F.col("n") / F.col("total")
    idf = F.log(n_docs / F.col("_df"))
    return out.select(
        doc_col, "word", "n", "total", tf.alias("tf"), idf.alias("idf")
    ).withColumn("tf_idf", F.col("tf") * F.col("idf"))


def tf_idf_by_group(words: DataFrame, group_col: str = "report") -> DataFrame:
    """tf-idf from already tokenised words, with ``group_col`` as the document.

    Rows with a missing group or word are dropped, each word is stripped to
    ASCII letters (case kept) and words left empty are dropped.
    Output ``(group_col, word, n, tf, idf, tf_idf)``.
    """
    cleaned = (
        words.where(~is_missing(group_col) & ~is_missing("word"))
        .select(group_col, clean_word("word").alias("word"))
        .where(F.col("word") != "")
    )
    weights = tf_idf(with_totals(term_counts(cleaned, group_col), group_col), group_col)
    return weights.select(group_col, "word", "n", "tf", "idf", "tf_idf")


def top_tf_idf_terms(weights: DataFrame, authors: DataFrame, k: int = 20) -> DataFrame:
    """The highest ``(author, word, tf_idf)`` rows across ``authors`` together, ties kept."""
    narrowed = keep_authors(weights.select("author", "word", "tf_idf"), authors)
    return top_k_with_ties(narrowed, "tf_idf", k)
