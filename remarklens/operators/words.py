"""Word frequencies: common words, word clouds, parts of speech, vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k, top_k_per_group
from remarklens.operators.tokens import remove_stop_words, tokenize
from remarklens.sources.lexicons import bounded_broadcast

# Relative standard deviation of the approximate distinct-word counts.
APPROX_DISTINCT_RSD = 0.01


def word_counts(tokens: DataFrame, group_cols=()) -> DataFrame:
    """``(*group_cols, word, n)``: token rows per word."""
    return tokens.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("n"))


def content_word_counts(remarks: DataFrame, stop_lexicon: DataFrame, group_cols=()) -> DataFrame:
    """Counts per word of the non-stop tokens of ``remarks``."""
    tokens = tokenize(remarks, keep=tuple(group_cols))
    return word_counts(remove_stop_words(tokens, stop_lexicon), group_cols)


def top_words(remarks: DataFrame, stop_lexicon: DataFrame, k: int = 20, order_col: str | None = "display_order") -> DataFrame:
    """``(word, n[, display_order])``: the ``k`` most frequent non-stop words."""
    out = top_k(content_word_counts(remarks, stop_lexicon), "n", ["word"], k, order_col=order_col)
    if order_col:
        out = out.withColumn(order_col, F.col(order_col).cast("int"))
    return out


def top_words_by_group(remarks: DataFrame, stop_lexicon: DataFrame, group_col: str, k: int = 20) -> DataFrame:
    """``(group_col, word, n, rank)``: the ``k`` most frequent non-stop words per group."""
    counts = content_word_counts(remarks, stop_lexicon, (group_col,))
    out = top_k_per_group(counts, [group_col], "n", ["word"], k)
    return out.select(group_col, "word", "n", F.col("rank").cast("int").alias("rank"))


def word_cloud_weights(counts: DataFrame, k: int = 30, candidates: int = 50, min_freq: int = 3) -> DataFrame:
    """Data behind a word cloud: ``(word, n, weight)``.

    Take the ``candidates`` most frequent words (ties by word), drop those
    seen fewer than ``min_freq`` times unless all are, keep the first ``k``
    and scale each count by the largest returned one. Everything after the
    first cut works on at most ``candidates`` rows.
    """
    cand = top_k(counts.select("word", "n"), "n", ["word"], candidates, order_col="_order")
    everything = Window.partitionBy()
    cand = cand.withColumn("_max", F.max("n").over(everything))
    kept = cand.where((F.col("n") >= min_freq) | (F.col("_max") < min_freq))
    first = kept.orderBy("_order").limit(k)
    return first.select(
        "word", "n", (F.col("n") / F.max("n").over(everything)).alias("weight"), "_order"
    ).orderBy("_order").drop("_order")


def pos_word_counts(
    remarks: DataFrame,
    stop_lexicon: DataFrame,
    pos_lexicon: DataFrame,
    tags=("Adjective", "Verb (transitive)", "Verb (intransitive)"),
    k: int = 50,
) -> DataFrame:
    """``(pos, word, n)``: per tag, the ``k`` most frequent non-stop words with it.

    Words are counted first and joined with the lexicon afterwards, so the
    join sees one row per distinct word, not one per token. A token counts
    once per lexicon row carrying its word and the tag.
    """
    counts = content_word_counts(remarks, stop_lexicon)
    lex = bounded_broadcast(pos_lexicon.select("word", "pos").where(F.col("pos").isin(*tags)))
    tagged = counts.join(lex, "word", "inner").groupBy("pos", "word").agg(F.sum("n").alias("n"))
    out = top_k_per_group(tagged, ["pos"], "n", ["word"], k)
    return out.select("pos", "word", F.col("n").cast("bigint").alias("n"))


def approx_distinct_words_by_author(tokens: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """``(author, n_tokens, distinct_words)`` with a HyperLogLog++ vocabulary size.

    The sketch has a fixed size per author, so the aggregation never holds an
    author's vocabulary; the estimate is capped by the exact token count.
    """
    agg = tokens.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).alias("_est"),
    )
    return agg.select(
        "author",
        "n_tokens",
        F.least(F.col("_est"), F.col("n_tokens")).cast("double").alias("distinct_words"),
    )


def cloud_weights_by_tag(counts: DataFrame, min_freq: int = 3) -> DataFrame:
    """``(pos, word, n, weight)``: one word cloud per tag, each word's size relative to the tag's largest.

    ``counts`` is ``(pos, word, n)``, already cut to the words to show. Words seen
    fewer than ``min_freq`` times are dropped unless all of the tag's words are.
    """
    largest = F.max("n").over(Window.partitionBy("pos"))
    sized = counts.withColumn("_max", largest).where((F.col("n") >= min_freq) | (F.col("_max") < min_freq))
    return sized.select("pos", "word", "n", (F.col("n") / F.col("_max")).alias("weight"))
