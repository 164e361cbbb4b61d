"""What the links between neighbouring words tell: groups of related words, and valence for words without a score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.graph import word_graph_vertices
from remarklens.sources.lexicons import label_column
from remarklens.sources.tables import discard, staged

# Valences are exact to this.
PRECISION = 1e-7


def _both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``(a, b, n)`` in both directions, without pairs of a word with itself."""
    pairs = pairs.where(F.col(a) != F.col(b))
    return pairs.select(F.col(a).alias("a"), F.col(b).alias("b"), "n").unionAll(pairs.select(F.col(b), F.col(a), "n"))


def spread_valence(bigram_counts: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """``(word, score, valence)`` for every word of the pairs.

    Valence is half the word's own score (0 without one) and half the mean valence of
    the words written next to it, weighted by how often they are. A word without
    neighbours keeps its score. Every round at least halves what is missing
    to the solution, so some twenty rounds are enough for a graph of any size.
    """
    counts = staged(bigram_counts, "pairs")
    links = staged(_both_ways(counts, "word1", "word2"), "links")
    scores = valence_lexicon.select("word", F.col(label_column(valence_lexicon, "valence")).cast("int").alias("score"))
    words = counts.select(F.explode(F.array("word1", "word2")).alias("word")).distinct().join(scores, "word", "left")
    own = F.coalesce("score", F.lit(0))
    current, change = staged(words.withColumn("valence", own.cast("double")), "valence"), 1.0
    discard(counts)
    while change > PRECISION:
        near = links.join(current.select(F.col("word").alias("b"), "valence"), "b").groupBy(F.col("a").alias("word"))
        mean = near.agg((F.sum(F.col("n") * F.col("valence")) / F.sum("n")).alias("mean"))
        valence = (own + F.coalesce("mean", own)) / 2
        moved = current.join(mean, "word", "left").select("word", "score", valence.alias("valence"), F.abs(valence - F.col("valence")).alias("change"))
        before, current = current, staged(moved, "valence")
        discard(before)
        change = current.agg(F.max("change")).first()[0] or 0.0
    discard(links)
    return current.drop("change")


def _merges(links: DataFrame, sizes: DataFrame, total: int) -> DataFrame:
    """``(old, new)`` for the groups that merge: each picks the partner of highest gain, and picks connect."""
    def exact(column):
        return F.col(column).cast("decimal(18,0)")

    a, b = (sizes.select(F.col("group").alias(c), F.col("size").alias(f"size_{c}")) for c in "ab")
    gain = F.lit(total).cast("decimal(18,0)") * exact("n") - exact("size_a") * exact("size_b")
    gains = links.join(a, "a").join(b, "b").withColumn("gain", gain).where("gain > 0")
    picks = staged(gains.groupBy("a").agg(F.min_by("b", F.struct(-F.col("gain"), F.col("b"))).alias("to")), "picks")
    # Following the picks ends at two groups that picked each other; the first of them is the root.
    back = picks.select(F.col("a").alias("to"), F.col("to").alias("back"))
    root = (F.col("back") == F.col("a")) & (F.col("a") < F.col("to"))
    roots = staged(picks.join(back, "to").select("a", F.when(root, F.col("a")).otherwise(F.col("to")).alias("to")), "roots")
    discard(picks)
    moving = True
    while moving:
        further = roots.select(F.col("a").alias("to"), F.col("to").alias("next"))
        before, roots = roots, staged(roots.join(further, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "roots")
        discard(before)
        moving = not roots.where("moved").isEmpty()
    first = roots.groupBy("to").agg(F.min("a").alias("new"))
    merges = staged(roots.join(first, "to").select(F.col("a").alias("old"), "new"), "merges")
    discard(roots)
    return merges


def word_groups(edges: DataFrame) -> DataFrame:
    """``(word, group_word, n_words)``: groups of words that are written together more than their frequency explains.

    Every word begins as a group. The gain of merging two groups compares the
    links between them with what their sizes let expect. In each round
    every group picks the partner with the highest gain above 0 (ties: the
    first by name), and groups connected by picks become one, until nothing is gained.
    A group is named after its first word. Counts are whole numbers throughout,
    so the result doesn't depend on how rows are spread.
    """
    links = staged(_both_ways(edges, "src", "dst").groupBy("a", "b").agg(F.sum("n").alias("n")), "group-links")
    sizes = staged(links.groupBy(F.col("a").alias("group")).agg(F.sum("n").alias("size")), "group-sizes")
    members = staged(word_graph_vertices(edges).select("word", F.col("word").alias("group")), "groups")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    while True:
        merges = _merges(links, sizes, total)
        if merges.isEmpty():
            break
        a, b, group = (merges.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in ("a", "b", "group"))

        def renamed(column):
            return F.coalesce(f"new_{column}", column)

        outside = links.join(a, "a", "left").join(b, "b", "left").select(renamed("a").alias("a"), renamed("b").alias("b"), "n").where("a != b")
        before = links, sizes, members, merges
        links = staged(outside.groupBy("a", "b").agg(F.sum("n").alias("n")), "group-links")
        sizes = staged(sizes.join(group, "group", "left").groupBy(renamed("group").alias("group")).agg(F.sum("size").alias("size")), "group-sizes")
        members = staged(members.join(group, "group", "left").select("word", renamed("group").alias("group")), "groups")
        discard(*before)
    discard(links, sizes, merges)
    n_words = members.groupBy("group").agg(F.count("*").alias("n_words"))
    return members.join(n_words, "group").select("word", F.col("group").alias("group_word"), "n_words")
