"""Approximate heavy hitters with bounded count error.

Each partition summarises its phrases with a mergeable Misra-Gries summary
of at most ``ceil(1 / epsilon)`` counters, updated one Arrow batch at a time:
the batch's exact counts are added to the counters and, when more than the
allowed number remain, the next-largest count is subtracted from all of them
and non-positive ones are dropped. A counter never exceeds its phrase's true
count and falls short of it by at most the partition's total subtraction
``d``, which is at most ``epsilon`` times the partition's rows.

Only the summaries leave a partition, so the shuffle moves at most
``partitions * ceil(1 / epsilon)`` rows however large the input is. Summing
the counters of a phrase and adding the sum ``D`` of all subtractions gives
an estimate between the true count and the true count plus ``epsilon * N``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k
from remarklens.sources.tables import staged

_SUMMARY_SCHEMA = "phrase string, c long, d long"


def _summarise(capacity: int, names: int):
    def run(batches):
        counters = pd.Series(dtype="int64")
        subtracted = 0
        seen: list[str] = []
        for batch in batches:
            if batch.empty:
                continue
            counts = batch["phrase"].value_counts()
            if len(seen) < names:
                seen.extend(p for p in counts.index[: names - len(seen)] if p not in set(seen))
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                subtracted += cut
                counters = counters - cut
                counters = counters[counters > 0]
        # Phrases seen here but no longer counted are named with a counter of
        # 0, a valid lower bound, so at least ``names`` phrases can be reported.
        spare = [p for p in seen if p not in counters.index]
        rows = pd.DataFrame(
            {
                "phrase": list(counters.index.astype(object)) + spare,
                "c": list(counters.values.astype("int64")) + [0] * len(spare),
            }
        )
        rows["d"] = 0
        marker = pd.DataFrame({"phrase": [None], "c": [0], "d": [subtracted]})
        yield pd.concat([rows, marker], ignore_index=True)

    return run


def approx_phrase_counts(grams: DataFrame, n: int, epsilon: float = 0.001, names: int = 0) -> DataFrame:
    """``(phrase, n_est)`` upper estimates for every phrase kept by a summary.

    Each partition also names up to ``names`` phrases it saw even when their
    counters were dropped, so a top-``names`` report is never short. Where no
    phrase stands out, such fillers make up the report; their estimates keep the
    same bounds. The summaries are stored, a few thousand rows, so the phrases
    are read once and counters and correction belong together.
    """
    capacity = max(1, math.ceil(1.0 / epsilon))
    words = [f"word{i}" for i in range(1, n + 1)]
    phrases = grams.select(F.concat_ws(" ", *words).alias("phrase"))
    summaries = staged(phrases.mapInPandas(_summarise(capacity, names), _SUMMARY_SCHEMA), "phrase-summaries")
    merged = summaries.groupBy("phrase").agg(F.sum("c").alias("c"), F.sum("d").alias("d"))
    slack = merged.where(F.col("phrase").isNull()).select(F.sum("d")).scalar()
    return merged.where(F.col("phrase").isNotNull()).select(
        "phrase", (F.col("c") + F.coalesce(slack, F.lit(0))).cast("bigint").alias("n_est")
    )


def approx_top_phrases(grams: DataFrame, n: int, k: int = 30, epsilon: float = 0.001) -> DataFrame:
    """The ``k`` phrases of highest estimated count, ties by phrase.

    Every phrase whose true count exceeds the ``k``-th highest true count by
    more than ``epsilon * N`` is returned.
    """
    return top_k(approx_phrase_counts(grams, n, epsilon, names=k), "n_est", ["phrase"], k)
