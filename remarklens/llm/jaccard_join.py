"""Groups of documents that share at least 80% of their five-word sequences.

Candidates come from MinHash bands: documents that agree in a whole band are
drawn into one cluster. Inside a cluster all pairs are compared on growing parts
of their MinHash values, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance. What is left
is verified on the exact sets of word sequences.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.components import connected_groups
from remarklens.llm.words import mix, slices, words
from remarklens.session import let_workers_import
from remarklens.sources.tables import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band of 24 x 5 values with probability (1 - 0.8 ** 5) ** 24 < 0.0001.
BANDS, BAND_ROWS = 24, 5
STEPS, STEP_HASHES = 8, 16
TOLERANCE = 1e-4
BLOCK_ROWS, BLOCK_BYTES = 128, 8 << 20
_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(0, 1 << 32, max(BANDS * BAND_ROWS, STEPS * STEP_HASHES), dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, len(_FACTORS), dtype=np.uint32)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, keys): the word sequences of text i are ``hashes[first[i]:first[i + 1]]``.

    A text of fewer words than a sequence is one sequence; one without words has
    none. Texts of the same words in the same order have the same key.
    """
    found = words(texts)
    n_words = np.diff(found.first)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS, 0) + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    start, end = np.repeat(found.first[:-1], counts) + place, np.repeat(found.first[1:], counts)
    padded = np.append(found.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(start), np.uint64)
    for i, factor in enumerate(_PLACES):
        total += np.where(start + i < end, padded[start + i] * factor, np.uint64(0))
    hashes = mix(total)
    keys = np.zeros(len(texts), np.uint64)
    if len(hashes):
        filled = counts > 0
        keys[filled] = np.add.reduceat(mix(hashes + place.astype(np.uint64)), first[:-1][filled])
    return hashes, first, keys


def minhashes(hashes: np.ndarray, first: np.ndarray, which: range) -> np.ndarray:
    """The smallest value of each text's hashes (texts are not empty) under each of the permutations ``which``."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    values, out = np.empty_like(low), np.empty((len(which), len(first) - 1), np.uint32)
    for row, i in enumerate(which):
        np.bitwise_xor(low, _MASKS[i], out=values)
        np.multiply(values, _FACTORS[i], out=values)
        np.minimum.reduceat(values, first[:-1], out=out[row])
    return out


def _band_keys(batches):
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            hashes, first, keys = shingles(texts)
            filled = np.flatnonzero(np.diff(first))
            bands = np.empty((0, BANDS), np.uint64)
            if len(filled):
                values = minhashes(hashes, np.append(first[filled], len(hashes)), range(BANDS * BAND_ROWS)).astype(np.uint64)
                rows = values.reshape(BANDS, BAND_ROWS, -1)
                bands = mix((rows * _PLACES[None, :BAND_ROWS, None]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]).T
            ends = np.concatenate([[0], np.cumsum(np.diff(first) > 0)]) * BANDS
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.ascontiguousarray(bands).ravel().view(np.int64)))
            ids, digests = (batch.column(i).slice(start, len(texts)) for i in (0, 2))
            own = pa.array(keys.view(np.int64), mask=np.diff(first) == 0)
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, digests, own, sizes, lists], names=["id", "digest", "key", "size", "bands"])


@lru_cache(maxsize=None)
def least_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``seen`` that leave a pair a chance of ``tolerance`` to reach the threshold.

    With every similarity as likely beforehand, ``m`` equal values of ``n`` leave
    a Beta distribution, whose upper tail is a sum of binomial terms.
    """
    tail = 0.0
    for matches in range(seen + 1):
        tail += comb(seen + 1, matches) * threshold**matches * (1 - threshold) ** (seen + 1 - matches)
        if tail >= tolerance:
            return matches
    return seen


def similar_pairs(texts: list[str], asked: np.ndarray) -> np.ndarray:
    """Which of the ``asked`` pairs (a symmetric matrix) of non-empty texts reach the threshold."""
    hashes, first, _ = shingles(pa.array(texts, pa.string()))
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    sizes = np.array([len(s) for s in sets])
    every, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    left = asked & (np.minimum.outer(sizes, sizes) >= THRESHOLD * np.maximum.outer(sizes, sizes))
    matches = np.zeros(left.shape, np.int32)
    for step in range(STEPS):
        if not left.any():
            return left
        for row in minhashes(every, starts, range(step * STEP_HASHES, (step + 1) * STEP_HASHES)):
            matches += row[:, None] == row
        left &= matches >= least_matches((step + 1) * STEP_HASHES)
    # Exact intersections: products of 0/1 columns, one column per sequence that several texts share.
    shared, column, uses = np.unique(every, return_inverse=True, return_counts=True)
    keep = uses[column] > 1
    column, text = np.cumsum(uses > 1)[column[keep]] - 1, np.repeat(np.arange(len(sets)), sizes)[keep]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    common, width = np.zeros(left.shape, np.float32), 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), width), np.float32)
        part[text[low:high], column[low:high] - begin] = 1
        common += part @ part.T
    return left & (common >= THRESHOLD * (np.add.outer(sizes, sizes) - common) - 1e-3)


def _tile_groups(keys: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """For each linked text its connected group within the tile and the number of documents it is linked to."""
    group = keys.copy()
    highest = np.iinfo(np.int64).max
    while True:
        lower = np.minimum(group, np.where(linked, group, highest).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    has = linked.any(axis=1)
    return pa.RecordBatch.from_arrays([pa.array(keys[has]), pa.array(group[has]), pa.array((linked @ copies)[has])], names=["key", "group", "links"])


def _compare_tiles(batches):
    """Rows arrive tile by tile; a tile holds one block of a cluster, or two that are compared with each other."""
    tile, rows = None, []

    def finished():
        blocks, keys, copies = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        asked = blocks[:, None] != blocks if tile[1] != tile[2] else ~np.eye(len(rows), dtype=bool)
        return _tile_groups(keys, copies, similar_pairs([r[3] for r in rows], asked))

    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for cluster, low, high, *row in zip(*columns):
            if (cluster, low, high) != tile:
                if len(rows) > 1:
                    yield finished()
                tile, rows = (cluster, low, high), []
            if not rows or rows[-1][1] != row[1]:  # a repeated row of the input is there twice
                rows.append(row)
    if len(rows) > 1:
        yield finished()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word sequences is 0.8 or more; ASCII case and punctuation don't count.
    Linked documents share a ``class_id``, the lowest id of their connected
    group, and ``n_links`` counts the other documents that a document is linked
    to. A document that is linked to none, or has no words (null, empty), is its
    own class. Repeated rows count as copies of each other. A row without an id
    gets the class of its group.

    Copies are counted first and then stand for one text. Clusters of different
    texts are cut into blocks, and every pair of blocks is compared in a step of
    bounded size, so no pairs are written out and no task holds a whole cluster.
    """
    let_workers_import(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = staged(rows.mapInArrow(_band_keys, f"id {kind}, digest long, key long, size long, bands array<long>"), "band-keys")
    # One row stands for all documents of the same words.
    chosen = F.min(F.struct("id", "digest", "size")).alias("row")
    copies = staged(keyed.filter("key IS NOT NULL").groupBy("key").agg(chosen, F.min("id").alias("id"), F.count("*").alias("copies")), "copies")
    texts = copies.select("key", "copies", "row.*")
    same_row = (F.col("a.id").eqNullSafe(F.col("b.id"))) & (F.col("a.digest") == F.col("b.digest"))
    bands = staged(keyed.alias("a").join(texts.alias("b"), same_row).select("b.key", F.explode("bands").alias("band")), "bands")
    leaders = bands.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("last")).filter("leader != last").drop("last")
    drawn = bands.join(leaders, "band").filter("key != leader").select(F.col("key").alias("a"), F.col("leader").alias("b"))
    members = connected_groups(drawn.distinct()).select(F.col("node").alias("key"), F.col("group").alias("cluster")).join(texts, "key")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int")
    placed = members.join(members.groupBy("cluster").agg(blocks.alias("blocks")), "cluster").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    tiles = (
        placed.alias("a")
        .join(rows.alias("b"), same_row)
        .select("cluster", "block", "key", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "copies", "text")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high", "key")
    )
    linked = staged(tiles.mapInArrow(_compare_tiles, "key long, group long, links long"), "links")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_groups(linked.select(F.col("key").alias("a"), F.col("group").alias("b"))).withColumnRenamed("node", "key")
    grouped = copies.select("key", "id").join(groups, "key")
    lowest = grouped.groupBy("group").agg(F.min("id").alias("class_id"))
    classes = grouped.join(lowest, "group").join(links, "key").select("key", "class_id", "links")
    by_key = copies.join(classes, "key", "left").select(
        "key", F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return keyed.join(by_key, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the lowest id of their group of near copies; rows without an id stay."""
    classes = near_duplicate_groups(docs, id_col, text_col)
    copies = staged(classes.filter(F.col(id_col) != F.col("class_id")).select(id_col), "near-copies")
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the number of its near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
