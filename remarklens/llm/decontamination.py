"""Which documents hold passages of a benchmark, word for word.

The words of the training texts are indexed in shards of about a megabyte: a
suffix array per shard orders the places where a test passage could begin. Every
suffix of every benchmark item is then looked up by binary search, which gives
all places of the shard where its first ten words stand. Neighbouring places
join to the longest verbatim matches, which are returned with their location.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.words import Words, slices, words
from remarklens.session import let_workers_import
from remarklens.sources.tables import staged

WINDOW = 10
BENCHMARK_BYTES = 32 << 20


class TestSuffixes(NamedTuple):
    """The distinct starts of the benchmark's suffixes, cut to one window.

    Words are numbered from 1 in order of their hash; 0 stands for any other
    word. ``keys`` packs the numbers of a window into 64-bit columns, so that
    comparing the columns compares the windows word by word.
    """

    vocabulary: np.ndarray
    bits: int
    keys: np.ndarray  # columns x windows
    sizes: np.ndarray  # words in each window
    uses: np.ndarray  # (window, item, place in the item), sorted
    items: list[str]

    @classmethod
    def of(cls, items: list[str], texts: list[str | None]) -> TestSuffixes:
        found = words(pa.array(texts, pa.string()))
        vocabulary = np.unique(found.hashes)
        bits = 16 if len(vocabulary) < 1 << 16 else 32
        numbers = np.searchsorted(vocabulary, found.hashes) + 1
        first, last = found.first[:-1], found.first[1:]
        # An item of fewer words than a window is one window.
        n_windows = np.where(last > first, np.maximum(last - first - WINDOW, 0) + 1, 0)
        item = np.repeat(np.arange(len(texts)), n_windows)
        place = np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        start = first[item] + place
        size = np.minimum(last[item] - start, WINDOW)
        rows = np.vstack([_pack(numbers, start, bits, size), size.astype(np.uint64)])
        windows, which = np.unique(rows, axis=1, return_inverse=True)
        uses = np.stack([which.ravel(), item, place], axis=1)
        return cls(vocabulary, bits, windows[:-1], windows[-1].astype(np.int64), uses[np.lexsort(uses.T[::-1])], items)


def _pack(numbers: np.ndarray, start: np.ndarray, bits: int, size: np.ndarray | None = None) -> np.ndarray:
    """The WINDOW numbers from each start on, several to a 64-bit column; 0 beyond ``size`` and the end."""
    per_column = 64 // bits
    columns = np.zeros((-(-WINDOW // per_column), len(start)), dtype=np.uint64)
    padded = np.append(numbers, np.zeros(WINDOW, numbers.dtype)).astype(np.uint64)
    for i in range(WINDOW):
        value = padded[start + i]
        if size is not None:
            value = np.where(i < size, value, np.uint64(0))
        columns[i // per_column] |= value << np.uint64(64 - bits * (i % per_column + 1))
    return columns


def _filled(keys: np.ndarray, sizes: np.ndarray, bits: int) -> np.ndarray:
    """Each window followed by the highest numbers: the upper end of what begins with it."""
    per_column, out = 64 // bits, keys.copy()
    for i in range(WINDOW):
        top = np.uint64(((1 << bits) - 1) << (64 - bits * (i % per_column + 1)))
        out[i // per_column] |= np.where(i >= sizes, top, np.uint64(0))
    return out


def _search(array: np.ndarray, probes: np.ndarray, after: bool) -> np.ndarray:
    """For each probe the number of sorted columns below it (or, with ``after``, not above it)."""
    low, high = np.zeros(probes.shape[1], np.int64), np.full(probes.shape[1], array.shape[1])
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, array.shape[1] - 1)
        below = np.full(len(low), after)
        for column, probe in zip(array[::-1], probes[::-1]):
            value = column[middle]
            below = (value < probe) | ((value == probe) & below)
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def _matches(found: Words, tests: TestSuffixes, known: np.ndarray) -> np.ndarray:
    """(text, first word, number of words, item) of the longest verbatim matches in one shard."""
    none = np.empty((0, 4), np.int64)
    if not len(tests.sizes) or not len(found.hashes):
        return none
    # Most words of a text are in no benchmark item; a small table rules them out before the exact look-up.
    maybe = np.flatnonzero(known[found.hashes >> np.uint64(44)])
    at = np.minimum(np.searchsorted(tests.vocabulary, found.hashes[maybe]), len(tests.vocabulary) - 1)
    same = tests.vocabulary[at] == found.hashes[maybe]
    text_of = found.text_of_word()
    # A 0 after each text keeps a window from reaching into the next one.
    numbers = np.zeros(len(found.hashes) + len(found.first), dtype=np.int64)
    numbers[maybe[same] + text_of[maybe[same]]] = at[same] + 1
    breaks = np.flatnonzero(numbers == 0)
    run = np.diff(breaks, prepend=-1) - 1
    # Suffixes that begin with too few benchmark words can't match, and need no place in the array.
    shortest = int(tests.sizes.min())
    long = run >= shortest
    counts = run[long] - shortest + 1
    start = np.repeat(breaks[long] - run[long], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(start):
        return none
    keys = _pack(numbers, start, tests.bits)
    order = np.lexsort(keys[::-1])
    array, suffixes = keys[:, order], start[order]
    low = _search(array, tests.keys, after=False)
    high = _search(array, _filled(tests.keys, tests.sizes, tests.bits), after=True)
    n_places = high - low
    window = np.repeat(np.arange(len(low)), n_places)
    place = suffixes[np.repeat(low, n_places) + np.arange(len(window)) - np.repeat(np.cumsum(n_places) - n_places, n_places)]
    # Every use of a window in an item; then neighbouring places on one diagonal are one longer match.
    begin = np.searchsorted(tests.uses[:, 0], window)
    n_uses = np.searchsorted(tests.uses[:, 0], window, side="right") - begin
    use = np.repeat(begin, n_uses) + np.arange(n_uses.sum()) - np.repeat(np.cumsum(n_uses) - n_uses, n_uses)
    place, size, (item, offset) = np.repeat(place, n_uses), np.repeat(tests.sizes[window], n_uses), tests.uses[use, 1:].T
    order = np.lexsort((place, place - offset, item))
    place, size, item, diagonal = place[order], size[order], item[order], (place - offset)[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(new)
    if not len(first):
        return none
    last = np.append(first[1:], len(place)) - 1
    text = np.searchsorted(found.first + np.arange(len(found.first)), place[first], side="right") - 1
    out = np.stack([text, place[first] - text - found.first[text], place[last] + size[last] - place[first], item[first]], axis=1)
    return out[np.lexsort(out.T[::-1])]


MATCHES = "array<struct<first_word:int,n_words:int,item_id:string>>"


def find_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Per row of ``docs`` its word count and its longest verbatim matches with benchmark items.

    Words are runs of letters and digits, with ASCII letters lower-cased and
    everything beyond ASCII taken as a letter. A match has at least ten words,
    or all words of a shorter item. Null and empty texts have no words and no
    match; nor do benchmark items without words. Repeated rows are searched
    each time; repeated item ids count as one item. Other columns are ignored.

    The texts stay in their tasks. The benchmark is sent to them once if it has
    up to ``max_bytes`` of text; a larger one is cut by item into parts below
    that size, each searched in a pass of its own, and the matches of each row
    are put together.
    """
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = -(-size // max_bytes) or 1
    if n_parts == 1:
        return _search_part(docs, tests, id_col, text_col)
    # Rows may share an id, so a row's matches are put together by its id and its text.
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.sha2(text_col, 256).alias("digest")).alias("row"), F.col(text_col).alias("text"))
    found = [
        _search_part(rows, tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part), "row", "text").withColumn("part", F.lit(part))
        for part in range(n_parts)
    ]
    union = found[0]
    for part in found[1:]:
        union = union.unionAll(part)
    # Rows that repeat in full have the same matches: these are kept once per part, and the row as often as it came.
    whole = union.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("matches")).alias("matches"), F.count_if(F.col("part") == 0).alias("copies")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return whole.select(F.col("row.id").alias(id_col), "n_words", "matches", copies.alias("copy")).drop("copy")


def _search_part(docs: DataFrame, tests: DataFrame, id_col: str, text_col: str) -> DataFrame:
    let_workers_import(docs.sparkSession)
    items = sorted((r["item_id"], r["text"]) for r in tests.collect())
    sent = docs.sparkSession.sparkContext.broadcast(TestSuffixes.of([i for i, _ in items], [t for _, t in items]))

    def run(batches):
        tests = sent.value
        known = np.zeros(1 << 20, bool)
        known[tests.vocabulary >> np.uint64(44)] = True
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                found = words(texts)
                text, first, size, item = _matches(found, tests, known).T
                spans = pa.StructArray.from_arrays(
                    [pa.array(first, pa.int32()), pa.array(size, pa.int32()), pa.array([tests.items[i] for i in item], pa.string())],
                    names=["first_word", "n_words", "item_id"],
                )
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(np.diff(found.first)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                    names=["id", "n_words", "matches"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_words long, matches {MATCHES}").withColumnRenamed("id", id_col)


def summarise(matches: DataFrame) -> DataFrame:
    """Turn the matches of each row into the number of words they cover and the items they come from."""
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["first_word"] + m["n_words"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), m["first_word"] + m["n_words"] - F.greatest(seen["end"], m["first_word"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    rest = [c for c in matches.columns if c not in ("n_words", "matches")]
    return matches.select(
        *rest,
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col("matches.n_words")), F.lit(0)).alias("longest_match"),
        "matches",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    Rows are told apart by ``id_col``; a row without an id is kept, as nothing
    can be said about it.
    """
    found = find_matches(docs, benchmark, id_col, text_col).filter(F.size("matches") > 0)
    # Stored, so that Spark knows how few they are before it decides how to join.
    hit = staged(found.select(id_col).distinct(), "contaminated")
    return docs.join(hit, id_col, "left_anti").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in ten-word passages of which benchmark items."""
    tables = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return summarise(find_matches(*tables))
