"""Word co-occurrence in context windows, normalised probabilities and PMI."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.session import let_workers_import

# Pairs of windows that a task sorts at once, different pairs that it holds at most before it passes them on, and rows that it passes on at once.
PAIRS_AT_ONCE, PAIRS_HELD, ROWS_AT_ONCE = 1 << 23, 1 << 22, 1 << 16
# A pair is a number of two word ids, which leaves room for a small count.
ID_BITS, COUNT_BITS = 28, 7


def unigram_counts(tokens: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each word, stop words included."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_shares(counts: DataFrame) -> DataFrame:
    """``(word, n, p)`` from ``(word, n)``: each word's share of all counted tokens.

    The total is a scalar subquery over the per-word counts. Pass counts
    that are already stored, so the subquery reads them instead of
    recomputing the tokens.
    """
    total = counts.select(F.sum("n")).scalar()
    return counts.select("word", "n", (F.col("n") / total).alias("p"))


def unigram_probabilities(tokens: DataFrame) -> DataFrame:
    """``(word, n, p)``: each word's share of all tokens, stop words included."""
    return word_shares(unigram_counts(tokens))


def _pairs_near(ids: np.ndarray, begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of word ids, each as one number, with the number of windows that hold both.

    Every run of ``size`` words between ``begin`` and ``end`` is a window. All four
    have one value per word. A window counts for a pair at the last place of each
    of the two words, so that repeats don't count again.
    """
    reach = size.copy()
    for gap in range(size.max(initial=1) - 1, 0, -1):
        repeated = np.flatnonzero(ids[gap:] == ids[:-gap])
        reach[repeated] = np.minimum(reach[repeated], gap)
    place = np.arange(len(ids))
    first, last = np.maximum(place - size + 1, begin), np.minimum(place + reach, end) - size
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for gap in range(min(size.max(initial=0), len(ids))):
        here = slice(len(ids) - gap)
        n = np.minimum(last[here], last[gap:]) - first[gap:] + 1
        met = np.flatnonzero(n > 0)
        a, b = ids[met], ids[met + gap]
        keys.append(np.minimum(a, b) << ID_BITS | np.maximum(a, b))
        counts.append(n[met])
    return np.concatenate(keys), np.concatenate(counts)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, with the sum of its counts."""
    if counts.max(initial=0) < 1 << COUNT_BITS:
        # Sorting plain numbers is several times faster than sorting by a key.
        both = np.sort(keys << COUNT_BITS | counts)
        keys, counts = both >> COUNT_BITS, both & (1 << COUNT_BITS) - 1
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _named(ids: dict[str | None, int], keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(word1, word2, n)`` with the words in order."""
    words = pa.array(list(ids), pa.string())
    order = pc.sort_indices(words, null_placement="at_start").to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words = words.take(pa.array(order))
    for start in range(0, len(keys), ROWS_AT_ONCE):
        part = keys[start : start + ROWS_AT_ONCE]
        a, b = rank[part >> ID_BITS], rank[part & (1 << ID_BITS) - 1]
        columns = [words.take(pa.array(np.minimum(a, b))), words.take(pa.array(np.maximum(a, b))), pa.array(counts[start : start + ROWS_AT_ONCE])]
        yield pa.RecordBatch.from_arrays(columns, names=["word1", "word2", "n"])


def upper_pair_counts(windows: DataFrame, size: int | None = None) -> DataFrame:
    """``(word1, word2, n)`` with ``word1 <= word2``: windows holding both words.

    Each row of ``windows`` is one window or, with ``size``, stands for all runs of
    so many of its words. A window counts once for a pair, however often it holds
    the words. Each task counts the pairs as numbers and passes on each pair once
    for some millions of different ones, so the pairs of single windows are never rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[str | None, int] = {}
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting, n_waiting = [], 0
        for batch in batches:
            runs = batch.column(0).drop_null()
            coded = runs.flatten().dictionary_encode(null_encoding="encode")
            known = np.array([ids.setdefault(word, len(ids)) for word in coded.dictionary.to_pylist()], np.int64)
            lengths = runs.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            begin, end = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)
            waiting.append(_pairs_near(known[coded.indices.to_numpy()], begin, end, end - begin if size is None else np.full(len(end), size)))
            n_waiting += len(waiting[-1][0])
            if n_waiting >= PAIRS_AT_ONCE:
                more = _added(*(np.concatenate(c) for c in zip(*waiting)))
                keys, counts = _added(*(np.concatenate(c) for c in zip((keys, counts), more)))
                waiting, n_waiting = [], 0
                if len(keys) >= PAIRS_HELD:
                    yield from _named(ids, keys, counts)
                    ids, keys, counts = {}, keys[:0], counts[:0]
        yield from _named(ids, *_added(*(np.concatenate(c) for c in zip((keys, counts), *waiting))))

    let_workers_import(windows.sparkSession)
    parts = windows.select("words").mapInArrow(count, "word1 string, word2 string, n long")
    return parts.groupBy("word1", "word2").agg(F.sum("n").alias("n"))


def cooccurrence_probabilities(windows: DataFrame) -> DataFrame:
    """``(word1, word2, n, p)`` for every ordered pair seen together in a window.

    ``n`` counts windows holding both words (repeats in a window count once),
    self pairs included; both orders appear with the same ``n``. ``p`` is
    ``n`` over the sum of ``n`` across all output rows. Pairs are counted once
    as ``word1 <= word2`` and mirrored after the shuffle, which halves the
    rows that are generated and moved.
    """
    return pair_shares(upper_pair_counts(windows))


def pair_shares(upper: DataFrame) -> DataFrame:
    """Mirror ``word1 <= word2`` pair counts into both orders and add each pair's share ``p``.

    The normaliser is a scalar subquery over ``upper``; pass counts that are
    already stored so that it does not recompute the windows.
    """
    total = upper.select(
        F.sum(F.when(F.col("word1") == F.col("word2"), F.col("n")).otherwise(2 * F.col("n")))
    ).scalar()
    both = F.when(
        F.col("word1") == F.col("word2"), F.array(F.struct(F.col("word1").alias("a"), F.col("word2").alias("b")))
    ).otherwise(
        F.array(
            F.struct(F.col("word1").alias("a"), F.col("word2").alias("b")),
            F.struct(F.col("word2").alias("a"), F.col("word1").alias("b")),
        )
    )
    mirrored = upper.select(F.explode(both).alias("pair"), "n")
    return mirrored.select(
        F.col("pair.a").alias("word1"), F.col("pair.b").alias("word2"), "n", (F.col("n") / total).alias("p")
    )


def normalized_cooccurrence(pairs: DataFrame, unigrams: DataFrame, above: int = 20) -> DataFrame:
    """Pairs with ``n > above`` and ``p_together = p / p1 / p2``.

    ``p`` keeps its normalisation over all pairs; ``p1`` and ``p2`` are the
    unigram probabilities of the two words.
    """
    kept = pairs.where(F.col("n") > above)
    u1 = unigrams.select(F.col("word").alias("word1"), F.col("p").alias("p1"))
    u2 = unigrams.select(F.col("word").alias("word2"), F.col("p").alias("p2"))
    joined = kept.join(u1, "word1", "left").join(u2, "word2", "left")
    return joined.select(
        "word1", "word2", "n", "p", "p1", "p2",
        F.try_divide(F.try_divide(F.col("p"), F.col("p1")), F.col("p2")).alias("p_together"),
    )


def pmi_matrix(normalized: DataFrame) -> DataFrame:
    """``(word1, word2, pmi)``: base-10 log of ``p_together`` for the kept pairs."""
    return normalized.select("word1", "word2", F.log10("p_together").alias("pmi"))
