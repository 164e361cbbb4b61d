"""Stretches in which the same words come again and again, found in each text and cut to their first period.

Every lag between equal words has a diagonal of matches. A stretch of period q
is q or more matches in a row on the diagonal of lag q, so a diagonal needn't be
looked at word by word: lags of 2s and more go in blocks of s words. For each
block its earlier occurrences count on their diagonals, and where a diagonal ends
after enough matches the run is known. So a text of n words takes n log n
steps, even if it is one word said n times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.text_columns import with_text_columns
from remarklens.llm.words import NONSPACE_BYTES, mix, words

MIN_WORDS = 12
_FIELDS = "text string, n_words long, runs array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ended_diagonals(levels: list[np.ndarray], low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lag, first, end) of the matches in a row on the diagonals ``low`` to ``high - 1`` that hold a whole block.

    ``levels[i]`` has a hash of the 2**i words from each place on; a block is as
    long as those of the last level.
    """
    hashes, size, n = levels[-1], 1 << (len(levels) - 1), len(levels[0])
    before = np.concatenate([np.zeros(high - 1, np.uint64), hashes])
    earlier = np.lib.stride_tricks.sliding_window_view(before, high - low)[: len(hashes) : size]
    block, column = np.divmod(np.flatnonzero(earlier == hashes[::size, None]), high - low)
    order = np.argsort(column * (len(earlier) + 1) + block, kind="stable")
    block, lag = block[order], high - 1 - column[order]
    opens = np.flatnonzero((np.diff(lag, prepend=0) != 0) | (np.diff(block, prepend=-2) != 1))
    closes = np.append(opens[1:], len(lag))[: len(opens)] - 1
    lag, first, end = lag[opens], block[opens] * size, (block[closes] + 1) * size
    # Less than a block more can match on either side.
    for level in reversed(levels[:-1]):
        step = n - len(level) + 1
        inside = end + step <= n
        at = np.where(inside, end, lag)
        end = end + step * (inside & (level[at] == level[at - lag]))
        inside = first - step >= lag
        at = np.where(inside, first - step, lag)
        first = first - step * (inside & (level[at] == level[at - lag]))
    return lag, first, end


def find_runs(hashes: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order, in texts whose words are ``hashes[first[i]:first[i + 1]]``.

    A run can't be made longer at either end, has ``min_words`` words or more
    and at least two periods, and its period is the smallest one it has.
    """
    sizes = np.diff(first)
    texts = np.argsort(-sizes, kind="stable")
    texts = texts[sizes[texts] >= max(min_words, 2)]
    if not len(texts):
        return np.empty((0, 4), np.int64)
    # Long texts first, each with an end that equals nothing else. Matches can't reach over it, and
    # those between two texts are fewer than their lag, so they are no run.
    sizes = sizes[texts] + 1
    starts = np.cumsum(sizes) - sizes
    joined = mix(np.arange(1, sizes.sum() + 1, dtype=np.uint64))
    place = np.arange(len(joined)) - np.repeat(starts, sizes)
    is_word = place < np.repeat(sizes - 1, sizes)
    joined[is_word] = hashes[(place + np.repeat(first[texts], sizes))[is_word]]

    found, levels, low, high = [], [joined], 1, 4
    while True:
        lag, begin, end = _ended_diagonals(levels, low, high)
        length = end - begin + lag
        keep = (length >= 2 * lag) & (length >= min_words)
        found.append(np.stack([begin - lag, length, lag])[:, keep])
        low, high = high, 2 * high
        n = int(sizes[sizes > 2 * low].sum())
        if not n:
            break
        levels = [level[: n - (1 << i) + 1] for i, level in enumerate(levels)]
        half = 1 << (len(levels) - 1)
        levels.append(mix(mix(levels[-1][:-half]) + levels[-1][half:]))
    begin, length, period = np.concatenate(found, axis=1)
    text = np.searchsorted(starts, begin, side="right") - 1
    rows = np.stack([texts[text], begin - starts[text], length, period], axis=1)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    # Multiples of a period end where it does.
    smallest = np.append(True, (np.diff(rows[:, :3], axis=0) != 0).any(axis=1))[: len(rows)]
    rows = rows[smallest]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapse(min_words: int):
    def work(texts: pa.Array) -> list[pa.Array]:
        found = words(texts, NONSPACE_BYTES)
        runs = find_runs(found.hashes, found.first, min_words)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        collapsed = []
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            own = text and text.split()
            if own and bounds[i] < bounds[i + 1]:
                change = np.zeros(len(own) + 1, np.int64)
                _, start, length, period = runs[bounds[i] : bounds[i + 1]].T
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                own = [own[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            collapsed.append(own and b" ".join(own).decode())
        pieces = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], fields=list(_RUN))
        return [
            pa.array([None if text is None else text or "" for text in collapsed], pa.string()),
            pa.array(np.diff(found.first)),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces),
        ]

    return work


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each periodic run of words cut to its first period, ``n_words`` and ``runs``.

    Words are what stands between blanks, tabs and line ends. A run is a longest
    stretch in which words ``period`` apart are equal, of ``min_words`` words and two
    periods at least; ``runs`` has its first word, counted from 0, its length and
    its smallest period, in order. Runs can overlap, and a word goes if any run has
    it after its first period. The words left are joined by one blank, also in
    texts without runs.

    A null text stays null and, like an empty one, has no words and no runs.
    Repeated rows are treated alike. Columns named ``n_words`` and ``runs`` are
    replaced. A text is held by one task, in about ten numbers for each word.
    """
    fields = _FIELDS if text_col == "text" else _FIELDS.replace("text string", f"`{text_col}` string")
    columns = [*[c for c in docs.columns if c.lower() not in ("n_words", "runs")], "n_words", "runs"]
    return with_text_columns(docs, text_col, fields, _collapse(min_words)).select(*[f"`{c}`" for c in columns])


def run_digests(collapsed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the longest, and checksums of all runs and of the words left."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return collapsed.select(id_col, text_col, "runs", longest.alias("longest"), listed.alias("listed")).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("collapsed_sha256"),
    )
