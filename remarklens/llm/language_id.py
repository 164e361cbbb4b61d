"""The language of a text, by how few phrases of a known language it can be cut into.

For each language a suffix automaton is built over a sample of labelled text. A
text is then parsed greedily into the longest phrases that occur in the sample.
The number of phrases, times the bits that name a place in the sample, is the
cross-parsing entropy of the text; the language with the lowest one wins.

The automata are stored as transition tables, and the blocks of many texts step
through them together, one character at a time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from remarklens.llm.words import slices
from remarklens.session import let_workers_import

SAMPLE_ROWS = 96
SAMPLE_CHARS = 600
BLOCK = 256
UNKNOWN = "und"
# Symbols 0 and 1 of every table: a character that the sample lacks, and the filling of a block.
FOREIGN, FILLING = 0, 1
ENDED = np.uint32(1 << 31)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(characters, ends, letters per text): lower-cased, with every run of other characters as one blank."""
    lower = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) for t in lower])
    letter = _letters()[codes]
    n_letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[np.concatenate([[0], ends])])
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    return np.where(letter, codes, np.uint32(32))[keep], kept, n_letters


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at != -1 and s not in moves[at]:
            moves[at][s] = state
            at = link[at]
        if at == -1:
            continue
        to = moves[at][s]
        if length[to] == length[at] + 1:
            link[state] = to
            continue
        twin = len(moves)
        moves.append(dict(moves[to]))
        length.append(length[at] + 1)
        link.append(link[to])
        link[to] = link[state] = twin
        while at != -1 and moves[at].get(s) == to:
            moves[at][s] = twin
            at = link[at]
    return moves


class Parser:
    """Counts the phrases of one language's sample that texts are made of."""

    def __init__(self, sample: tuple[str, ...]):
        codes, _, _ = _characters([t + " " for t in sample])
        alphabet = np.unique(codes)
        self.symbol_of = np.full(0x110000, FOREIGN, dtype=np.uint16)
        self.symbol_of[alphabet] = np.arange(len(alphabet)) + 2
        self.bits = float(np.log2(len(codes) + 2))
        moves = suffix_automaton(self.symbol_of[codes].tolist())
        self.width = len(alphabet) + 2
        # Where no phrase goes on, the next one starts with the same character.
        restart = np.zeros(self.width, dtype=np.uint32)
        for symbol, to in moves[0].items():
            restart[symbol] = to * self.width
        table = np.tile(restart | ENDED, (len(moves), 1))
        table[:, FILLING] = np.arange(len(moves)) * self.width
        rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        columns = np.fromiter((s for m in moves for s in m), np.int64, len(rows))
        table[rows, columns] = np.fromiter((t for m in moves for t in m.values()), np.int64, len(rows)) * self.width
        self.table = table.ravel()

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases in each column of characters (0: filling)."""
        symbols = np.where(blocks == 0, FILLING, self.symbol_of[blocks]).astype(np.uint32)
        state = np.zeros(blocks.shape[1], np.uint32)
        count = np.zeros(blocks.shape[1], np.uint32)
        for row in symbols:
            row += state
            np.take(self.table, row, out=state, mode="clip")
            count += state >> np.uint32(31)
            state &= ~ENDED
        return count + 1


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> list[tuple[str, Parser]]:
    return [(lang, Parser(texts)) for lang, texts in samples]


def _predict(texts: list[str], parsers: list[tuple[str, Parser]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and bits per character of each text."""
    codes, ends, letters = _characters(texts)
    sizes = np.diff(ends, prepend=0)
    n_blocks = -(-sizes // BLOCK)
    first = np.cumsum(n_blocks) - n_blocks
    blocks = np.zeros(int(n_blocks.sum()) * BLOCK, dtype=np.uint32)
    blocks[np.arange(len(codes)) + np.repeat(first * BLOCK - (ends - sizes), sizes)] = codes
    blocks = np.ascontiguousarray(blocks.reshape(-1, BLOCK).T)
    total = np.zeros((len(parsers), blocks.shape[1] + 1))
    for i, (_, parser) in enumerate(parsers):
        total[i, 1:] = np.cumsum(parser.phrases(blocks) * parser.bits)
    bits = (total[:, first + n_blocks] - total[:, first]) / np.maximum(sizes, 1)
    order = np.argsort(bits, axis=0, kind="stable")
    best = np.take_along_axis(bits, order[:1], 0)[0]
    second = np.take_along_axis(bits, order[1:2], 0)[0] if len(parsers) > 1 else np.full(len(texts), np.inf)
    known = letters > 0
    lang = [parsers[i][0] if k else UNKNOWN for i, k in zip(order[0], known)]
    return lang, np.where(known, 1 - best / np.maximum(second, 1e-9), 0.0), np.where(known, best, 0.0)


def sample_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """A bounded sample of each language: SAMPLE_ROWS rows in order of a hash, SAMPLE_CHARS from the middle of each.

    The rows are picked from ids and labels alone; only their texts are then read.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).filter("lang IS NOT NULL AND id IS NOT NULL")
    picked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_ROWS).select("id", "lang")
    text = F.col(text_col)
    middle = F.greatest(F.lit(1), ((F.length(text) - SAMPLE_CHARS) / 2).cast("int"))
    texts = labelled.select(F.col(id_col).alias("id"), F.substring(text, middle, F.lit(SAMPLE_CHARS)).alias("text"))
    # At most SAMPLE_ROWS rows for each language.
    found = texts.join(F.broadcast(picked), "id").filter(F.col("text").rlike(r"\p{L}")).collect()
    samples: dict[str, set[str]] = {}
    for row in found:
        samples.setdefault(row["lang"], set()).add(row["text"])
    return tuple((lang, tuple(sorted(samples[lang]))) for lang in sorted(samples))


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    keep: list[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The columns ``keep`` (by default the id) with ``lang_pred``, ``score`` and ``bits_per_char`` for every row of ``docs``.

    The whole text is parsed. The languages and their samples come from the text
    and label of ``labelled``; the label, id and other columns of ``docs`` play no
    part in what is predicted.
    ``score`` is the share by which the best language needs fewer bits than the
    second best, so 0 is a tie (the first language by name wins it).
    ``bits_per_char`` tells how well the text fits the best language at all. A
    text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is no labelled row.
    """
    let_workers_import(docs.sparkSession)
    samples = docs.sparkSession.sparkContext.broadcast(sample_languages(labelled, id_col, text_col, lang_col))

    def run(batches):
        parsers = _parsers(samples.value)
        for batch in batches:
            for start, texts in slices(batch.column(len(kept))):
                strings = [t or "" for t in texts.to_pylist()]
                if parsers and any(strings):
                    lang, score, bits = _predict(strings, parsers)
                else:
                    lang, score, bits = [UNKNOWN] * len(strings), np.zeros(len(strings)), np.zeros(len(strings))
                own = batch.slice(start, len(strings)).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(lang, pa.string()), pa.array(score), pa.array(bits)], names=schema.names)

    found = {"lang_pred": T.StringType(), "score": T.DoubleType(), "bits_per_char": T.DoubleType()}
    kept = [docs.schema[c] for c in keep or [id_col] if c not in found]
    schema = T.StructType([*kept, *(T.StructField(c, t) for c, t in found.items())])
    return docs.select(*[f"`{f.name}`" for f in kept], F.col(text_col).alias("_text")).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the part that nothing is learned from, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_char")
