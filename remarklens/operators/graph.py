"""The word graph: frequent adjacent pairs as directed, weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_graph_edges(bigram_counts: DataFrame, above: int = 75) -> DataFrame:
    """``(src, dst, n)`` for ordered pairs counted strictly more than ``above`` times."""
    return bigram_counts.where(F.col("n") > above).select(
        F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"
    )


def word_graph_vertices(edges: DataFrame) -> DataFrame:
    """``(word)``: the distinct words at either end of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("word")).distinct()


def seed_words(seeds) -> list[str]:
    """Lower-case the seed names and split them into single words."""
    words: list[str] = []
    for seed in seeds:
        for w in seed.lower().split():
            if w not in words:
                words.append(w)
    return words


def word_neighborhood(bigram_counts: DataFrame, seeds, above: int = 5) -> DataFrame:
    """Edges with count above ``above`` that start or end at a seed word."""
    words = seed_words(seeds)
    near = F.col("word1").isin(*words) | F.col("word2").isin(*words)
    return bigram_counts.where(near & (F.col("n") > above)).select(
        F.col("word1").alias("src"), F.col("word2").alias("dst"), "n"
    )
