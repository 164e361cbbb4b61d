"""Words used alike: the nearest neighbours of word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k_per_group
from remarklens.sources.tables import staged

BLOCK_WORDS = 2048
SHORTEST = 1e-6


def related_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(word, rank, related_word, similarity)``: for each word the ``k`` others of highest cosine similarity.

    ``vectors`` is ``(word, vector)``; words whose vector is shorter than SHORTEST
    take no part. Words are dealt into blocks, and every block of words is compared
    with every block of candidates by one matrix product; only the ``k`` best of a
    block leave its task, so no pair list is written out.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = staged(
        vectors.withColumn("norm", norm).where(F.col("norm") >= SHORTEST).select("word", F.transform("vector", lambda x: x / F.col("norm")).alias("unit")),
        "unit-vectors",
    )
    n = max(1, -(-unit.count() // BLOCK_WORDS))
    blocked = unit.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(n)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = blocked.select(F.lit(True).alias("asks"), "word", "unit", F.col("block").alias("a"), other.alias("b"))
    offered = blocked.select(F.lit(False).alias("asks"), "word", "unit", other.alias("a"), F.col("block").alias("b"))

    def best(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy(zero_copy_only=False)
        words = tile.column("word").to_numpy(zero_copy_only=False)
        units = np.array(tile.column("unit").to_pylist(), dtype=np.float64).reshape(len(asks), -1)
        own, others = words[asks], words[~asks]
        if not len(own) or not len(others):
            return pa.table({"word": pa.array([], pa.string()), "related_word": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})
        alike = np.clip(units[asks] @ units[~asks].T, -1, 1)
        alike[own[:, None] == others] = -2  # a word isn't related to itself
        top = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(own)), top.shape[1])
        similarity = alike[rows, top.ravel()]
        kept = similarity > -2
        return pa.table({"word": pa.array(own[rows][kept], pa.string()), "related_word": pa.array(others[top.ravel()][kept], pa.string()), "similarity": similarity[kept]})

    found = asked.unionAll(offered).groupBy("a", "b").applyInArrow(best, "word string, related_word string, similarity double")
    ranked = top_k_per_group(found, ["word"], "similarity", ["related_word"], k)
    return ranked.select("word", F.col("rank").cast("int").alias("rank"), "related_word", "similarity")
