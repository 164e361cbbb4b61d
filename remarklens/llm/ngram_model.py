"""How probable each text is to a language model that is counted on the corpus itself.

The model is built level by level. A task counts the n-grams of its texts and
sends one sorted, packed run of counts to each shard of the level; the task of a
shard merges its runs and stores that part of the trie. An n-gram is counted only
if both shorter ones inside it were kept, and kept if it occurs often enough; once is, unless
a caller asks for more.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.ngram_trie import HASH_RANGE, ContextShard, Shard, Trie, WordShard, remove, shard_bounds, shard_of
from remarklens.llm.words import NONSPACE_BYTES, slices, words
from remarklens.session import let_workers_import, scratch_path

ORDER = 3
RUN_KEYS = 8_000_000
TEXT_BYTES = 4_000_000
# Training text behind each shard; the task that builds a shard holds its n-grams.
SHARD_BYTES = 16 << 20
MOST_NODES = 1 << 31
END = 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """62-bit hashes of all tokens, and where each text begins; a text's last token is its end."""
    found = words(texts, NONSPACE_BYTES)
    tokens = np.full(len(found.hashes) + len(texts), END, dtype=np.int64)
    tokens[np.arange(len(found.hashes)) + found.text_of_word()] = (found.hashes >> np.uint64(2)).view(np.int64)
    return tokens, found.first[:-1] + np.arange(len(texts))


@lru_cache(maxsize=1)
def _trie(root: str, levels: tuple[tuple[Shard, ...], ...], n_shards: int) -> Trie:
    return Trie(root, [list(shards) for shards in levels], n_shards)


def _after(nodes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The node before each token; none before the first of a text."""
    before = np.roll(nodes, 1)
    before[starts] = -1
    return before


def _keys(texts: pa.Array, trie: Trie | None, min_count: int) -> np.ndarray:
    """The n-grams of the level after the trie's last: (context, word), or the hashes of the words for the first."""
    tokens, starts = _tokens(texts)
    if trie is None:
        return tokens
    word, counts = trie.find_words(tokens)
    nodes = np.where(counts >= min_count, word, -1)
    for depth in range(1, len(trie.levels)):
        nodes, _, _ = trie.find_next(depth, _after(nodes, starts), word)
    context = _after(nodes, starts)
    both = (context >= 0) & (nodes >= 0)
    return context[both] << 32 | word[both]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, all first bytes first, so that the shuffle's compression finds the zeros."""
    return np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class NgramModel:
    """A stored model: the folder of its files, the shards of each level and how often an n-gram must occur to be kept."""

    def __init__(self, spark: SparkSession, n_shards: int, min_count: int = 1):
        self.spark, self.n_shards, self.min_count, self.levels = spark, n_shards, min_count, ()
        self.root = scratch_path(spark, "ngram-model")
        system, path = fs.FileSystem.from_uri(self.root)
        system.create_dir(path, recursive=True)

    def _arguments(self) -> tuple:
        return self.root, self.levels, self.n_shards

    def add_level(self, texts: DataFrame, last: bool = False) -> None:
        """Count the next longer n-grams of the column ``text`` and store those that occur often enough.

        The counts of a level are deleted once the next is there; those of the ``last`` aren't stored.
        """
        stored, n_shards, min_count, depth = self._arguments(), self.n_shards, self.min_count, len(self.levels)
        n_contexts = sum(s.size for s in self.levels[-1]) if depth else 0

        def runs(batches):
            trie = _trie(*stored) if depth else None
            held, size = [], 0

            def merged():
                keys, counts = _summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
                shards = shard_of(keys >> 32, n_shards, n_contexts) if depth else keys // -(-HASH_RANGE // n_shards)
                present, start = np.unique(shards, return_index=True)
                for shard, own, n in zip(present.tolist(), np.split(keys, start[1:]), np.split(counts, start[1:])):
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "keys": pa.array([_packed(own)], pa.binary()), "counts": pa.array([n.astype(np.uint32).tobytes()], pa.binary())})

            for batch in batches:
                for _, part in slices(batch.column(0), TEXT_BYTES):
                    held.append(np.unique(_keys(part, trie, min_count), return_counts=True))
                    size += len(held[-1][0])
                    if size > RUN_KEYS:
                        yield from merged()
                        held, size = [], 0
            if size:
                yield from merged()

        def build(batches):
            shard, held = None, []

            def finished():
                keys, counts = _summed(np.concatenate([_unpacked(k) for k, _ in held]), np.concatenate([np.frombuffer(c, np.uint32) for _, c in held]).astype(np.int64))
                name = f"{depth}-{shard}-{uuid.uuid4().hex}"
                if depth:
                    keep = counts >= min_count
                    keys, counts = keys[keep], counts[keep]
                if not len(keys):
                    return
                if depth:
                    start, end = shard_bounds(shard, n_shards, n_contexts)
                    ContextShard.store(stored[0], name, (keys >> 32) - start, keys & 0xFFFFFFFF, counts, _trie(*stored).counts_of(start, end), not last)
                else:
                    WordShard.store(stored[0], name, keys, counts)
                yield pa.RecordBatch.from_pydict({"number": pa.array([shard], pa.int32()), "name": [name], "size": [len(keys)], "total": [int(counts.sum())]})

            for batch in batches:
                for number, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    if number != shard:
                        if held:
                            yield from finished()
                        shard, held = number, []
                    held.append((keys, counts))
            if held:
                yield from finished()

        sent = texts.mapInArrow(runs, "shard int, keys binary, counts binary")
        done = sent.repartition(n_shards, "shard").sortWithinPartitions("shard").mapInArrow(build, "number int, name string, size long, total long")
        self.levels += (tuple(sorted(Shard(*row) for row in done.collect())),)
        if sum(shard.size for shard in self.levels[-1]) >= MOST_NODES:
            raise OverflowError(f"{MOST_NODES} or more n-grams of {depth + 1} words; leave out rare ones with a higher min_count")
        if depth > 1:
            for shard in self.levels[depth - 1]:
                remove(self.root, f"{shard.name}-counts")

    def score(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        stored, min_count = self._arguments(), self.min_count

        def run(batches):
            trie = _trie(*stored)
            for batch in batches:
                for start, texts in slices(batch.column(1), TEXT_BYTES):
                    yield _scores(batch.column(0).slice(start, len(texts)), texts, trie, min_count)

        kind = docs.schema[id_col].dataType.simpleString()
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        return rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)


def _scores(ids: pa.Array, texts: pa.Array, trie: Trie, min_count: int) -> pa.RecordBatch:
    tokens, starts = _tokens(texts)
    word, counts = trie.find_words(tokens)
    base = (counts + 0.5) / (trie.tokens + 0.5 * (trie.types + 1))
    chance, nodes = base, np.where(counts >= min_count, word, -1)
    for depth in range(1, len(trie.levels)):
        nodes, shares, rests = trie.find_next(depth, _after(nodes, starts), word)
        chance = shares + rests * chance
    n_tokens = np.diff(np.append(starts, len(tokens)))
    sums = [np.add.reduceat(v, starts) for v in ((counts > 0).astype(np.int64), np.log10(base), np.log10(chance))]
    columns = [ids, *map(pa.array, (n_tokens, sums[0], np.full(len(ids), trie.tokens), sums[1], sums[2]))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, min_count: int = 1) -> DataFrame:
    """Log10 probability of every text of ``docs`` under an n-gram model of all texts of ``training``.

    Tokens are runs of non-blank characters with ASCII letters in lower case, and
    one end per text. ``score`` is the model's, ``base_score`` that of single
    tokens with half a count added to each; ``n_known`` counts tokens that occur
    in training, ``train_tokens`` is the size of the training text. A null or
    empty text is an end alone. Repeated rows are scored, and counted, each time.
    Without training rows every token is unknown and has probability 1.

    All n-grams of the training texts count; with a higher ``min_count`` rarer ones
    are left out, which saves space and gives their texts the probability of
    shorter contexts.

    Nothing is held in one place: counts are shuffled by range, and the levels
    lie in the shared checkpoint folder, where the scoring tasks map them. A
    level can have 2**31 n-grams; larger corpora raise an error and need a higher
    ``min_count``.
    """
    let_workers_import(docs.sparkSession)
    texts = training.select(F.col(text_col).alias("text"))
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    model = NgramModel(docs.sparkSession, 1 + n_bytes // SHARD_BYTES, min_count)
    for depth in range(order):
        model.add_level(texts, last=depth == order - 1)
    return model.score(docs, id_col, text_col)


def held_out() -> Column:
    """The fifth of the documents that the model doesn't learn from, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document to a model that has learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_texts(docs, docs.filter(~held_out()))
    return scores.withColumn("held_out", held_out())
