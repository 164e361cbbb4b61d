"""Connected groups of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.sources.tables import discard, staged


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``edges (a, b)``; ``group`` is the smallest node of its connected group.

    In every round each node merges into its smallest neighbour, and the edges
    are rewritten to what their ends merged into. A star is one node after a
    single round, and a chain shrinks by half or more, so a few rounds are
    enough. A node with very many edges is summed before the shuffle. Every round
    is stored, so that no later one goes back to the beginning. Null ends are
    ignored; without edges there are no rows.
    """
    ends = edges.filter("a != b").select("a", "b")
    both = staged(ends.unionAll(ends.select("b", "a")).distinct(), "edges")
    merged = None
    while merged is None or not both.isEmpty():
        step = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "merge-step")
        by_a, by_b = step.select("a", F.col("to").alias("to_a")), step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = both.join(by_a, "a").join(by_b, "b").filter("to_a != to_b")
        before, both = both, staged(left.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
        discard(before)
        if merged is None:
            merged = step.select(F.col("a").alias("node"), F.col("to").alias("group"))
        else:
            moved = step.select(F.col("a").alias("group"), "to")
            merged = staged(merged.join(moved, "group", "left").select("node", F.coalesce("to", "group").alias("group")), "merged")
    return merged
