"""An n-gram model as a trie in compact arrays that are memory-mapped, not loaded.

Level 1 holds the words, by hash. A node of a deeper level is a word after a
context, which is a node one level up. The children of all contexts stand one
after another; where those of a context begin is a monotone sequence in
Elias-Fano form, and a child is found by a successor search among its siblings.
Each node has the discounted share of its word in the context, each context the
share that is left for shorter contexts, both as 16-bit logarithms.

Levels are cut into shards by ranges of hashes or contexts, each with files of
its own.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
from pyarrow import fs

DISCOUNT = 0.75
HASH_RANGE = 1 << 62
# Logarithms to base 10 in steps of 1/4096; the last code stands for 0.
STEPS = 4096
DECODED = np.append(10.0 ** (-np.arange(65535) / STEPS), 0.0)


def encoded(shares: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(shares) * STEPS), 65534).astype(np.uint16)


def save(root: str, name: str, array: np.ndarray) -> None:
    system, path = fs.FileSystem.from_uri(root)
    with system.open_output_stream(f"{path}/{name}.npy") as file:
        np.save(file, array)


def remove(root: str, name: str) -> None:
    system, path = fs.FileSystem.from_uri(root)
    system.delete_file(f"{path}/{name}.npy")


def load(root: str, name: str) -> np.ndarray:
    """The array, memory-mapped if the folder is mounted here."""
    system, path = fs.FileSystem.from_uri(root)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r").view(np.ndarray)
    with system.open_input_file(f"{path}/{name}.npy") as file:
        return np.load(io.BytesIO(file.read()))


class EliasFano(NamedTuple):
    """A monotone sequence: low bits in an array, high bits in unary in ``bits``, and the ones before each of its words."""

    low: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width = cls._width(len(values), int(values[-1]) if len(values) else 0)
        low = (values & ((1 << width) - 1)).astype(np.min_scalar_type((1 << width) - 1))
        ones = (values >> width) + np.arange(len(values))
        flags = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(ones) else 64, dtype=bool)
        flags[ones] = True
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        return cls(low, bits, np.concatenate([[0], counts])[: len(bits) + 1])

    @staticmethod
    def _width(n: int, highest: int) -> int:
        return max(0, (highest // max(n, 1)).bit_length() - 1)

    def get(self, at: np.ndarray, highest: int) -> np.ndarray:
        """The values at the places ``at``; ``highest`` is the last value of the sequence."""
        word = np.searchsorted(self.before, at, side="right") - 1
        rest, bits, place = at - self.before[word], self.bits[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            up = rest >= below
            rest, place = rest - below * up, place + half * up
            bits = np.where(up, bits >> np.uint64(half), bits)
        return ((place - at) << self._width(len(self.low), highest)) | self.low[at]


def successor(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of sorted ``values`` the place of the first one that isn't below ``wanted``, and whether it equals it."""
    end = high
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = np.minimum((low + high) >> 1, len(values) - 1)
        below = (values[middle] < wanted) & (low < high)
        low, high = np.where(below, middle + 1, low), np.where(below, high, np.maximum(middle, low))
    found = low < end
    found[found] = values[low[found]] == wanted[found]
    return low, found


class Shard(NamedTuple):
    """What a task reports of the part it has stored; ``total`` sums the counts."""

    number: int
    name: str
    size: int
    total: int


class WordShard:
    def __init__(self, root: str, shard: Shard, first: int, n_shards: int):
        self.first, self.hashes, self.counts = first, load(root, f"{shard.name}-hashes"), load(root, f"{shard.name}-counts")
        width = -(-HASH_RANGE // n_shards)
        self.start = shard.number * width
        self.shift = max(0, width.bit_length() - max(1, shard.size.bit_length()))
        edges = np.arange((width >> self.shift) + 1) << self.shift
        self.buckets = np.append(np.searchsorted(self.hashes, edges + self.start), len(self.hashes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = (hashes - self.start) >> self.shift
        at, found = successor(self.hashes, self.buckets[bucket], self.buckets[bucket + 1], hashes)
        at = np.minimum(at, len(self.hashes) - 1)
        return np.where(found, at + self.first, -1), np.where(found, self.counts[at], 0)

    @staticmethod
    def store(root: str, name: str, hashes: np.ndarray, counts: np.ndarray) -> None:
        save(root, f"{name}-hashes", hashes)
        save(root, f"{name}-counts", counts)


class ContextShard:
    """Contexts ``start`` to ``end`` of one level and their children."""

    FIELDS = ("low", "bits", "before", "children", "shares", "rests")

    def __init__(self, root: str, shard: Shard, first: int, bounds: tuple[int, int]):
        self.first, self.size, (self.start, self.end) = first, shard.size, bounds
        low, bits, before, self.children, self.shares, self.rests = (load(root, f"{shard.name}-{f}") for f in self.FIELDS)
        self.pointers = EliasFano(low, bits, before)
        self.node_counts = lambda: load(root, f"{shard.name}-counts")

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(node or -1, share, rest) of each word after its context."""
        local = contexts - self.start
        low, high = (self.pointers.get(local + i, self.size) for i in (0, 1))
        at, found = successor(self.children, low, high, words)
        at = np.minimum(at, len(self.children) - 1)
        return np.where(found, at + self.first, -1), DECODED[np.where(found, self.shares[at], 65535)], DECODED[self.rests[local]]

    @classmethod
    def store(cls, root: str, name: str, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, context_counts: np.ndarray, keep_counts: bool) -> None:
        """``contexts`` count from 0 and are sorted, their words as well; ``context_counts`` has all contexts of the shard.

        Only building the next level needs ``counts``.
        """
        pointers = EliasFano.of(np.searchsorted(contexts, np.arange(len(context_counts) + 1)))
        kept = np.bincount(contexts, counts - DISCOUNT, len(context_counts))
        shares = encoded((counts - DISCOUNT) / context_counts[contexts])
        rests = encoded(1 - kept / np.maximum(context_counts, 1))
        for field, array in zip(cls.FIELDS, (*pointers, words.astype(np.uint32), shares, rests)):
            save(root, f"{name}-{field}", array)
        if keep_counts:
            save(root, f"{name}-counts", counts.astype(np.min_scalar_type(counts.max(initial=0))))


class Trie:
    """All stored levels of a model. Nodes are numbered through the shards of a level."""

    def __init__(self, root: str, levels: list[list[Shard]], n_shards: int):
        self.n_shards = n_shards
        self.tokens, self.types = (sum(getattr(s, f) for s in levels[0]) for f in ("total", "size"))
        self.levels: list[dict[int, WordShard | ContextShard]] = []
        n_contexts = 0
        for depth, shards in enumerate(levels):
            first, loaded = 0, {}
            for shard in sorted(shards):
                if depth:
                    loaded[shard.number] = ContextShard(root, shard, first, shard_bounds(shard.number, n_shards, n_contexts))
                else:
                    loaded[shard.number] = WordShard(root, shard, first, n_shards)
                first += shard.size
            self.levels.append(loaded)
            n_contexts = first
        self.n_nodes = n_contexts

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(node or -1, count) of each word."""
        nodes, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for at, shard in self._by_shard(0, hashes // -(-HASH_RANGE // self.n_shards)):
            nodes[at], counts[at] = shard.find(hashes[at])
        return nodes, counts

    def find_next(self, depth: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(node or -1, share, rest) of each word after its context, a node of level ``depth``; -1: no such context."""
        nodes, shares, rests = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
        known = np.flatnonzero(contexts >= 0)
        # Each different pair is looked up once, in the order in which the shards store them.
        pairs, pair = np.unique(contexts[known] << 32 | words[known] & 0xFFFFFFFF, return_inverse=True)
        contexts, words = pairs >> 32, pairs & 0xFFFFFFFF
        found = np.full(len(pairs), -1), np.zeros(len(pairs)), np.ones(len(pairs))
        n_contexts = sum(len(s.hashes) if depth == 1 else s.size for s in self.levels[depth - 1].values())
        for at, shard in self._by_shard(depth, shard_of(contexts, self.n_shards, n_contexts)):
            for field, values in zip(found, shard.find(contexts[at], words[at])):
                field[at] = values
        for field, values in zip((nodes, shares, rests), found):
            field[known] = values[pair]
        return nodes, shares, rests

    def _by_shard(self, depth: int, numbers: np.ndarray):
        shards = self.levels[depth]
        if self.n_shards == 1:
            yield from ((np.arange(len(numbers)), s) for s in shards.values())
            return
        order = np.argsort(numbers.astype(np.uint16) if self.n_shards < 1 << 16 else numbers, kind="stable")
        present, start = np.unique(numbers[order], return_index=True)
        for number, at in zip(present.tolist(), np.split(order, start[1:])):
            if number in shards:
                yield at, shards[number]

    def counts_of(self, start: int, end: int) -> np.ndarray:
        """How often the nodes ``start`` to ``end`` of the deepest level occur."""
        parts = []
        for shard in self.levels[-1].values():
            counts = shard.counts if isinstance(shard, WordShard) else shard.node_counts()
            parts.append(counts[max(0, start - shard.first) : max(0, end - shard.first)])
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def shard_of(contexts: np.ndarray, n_shards: int, n_contexts: int) -> np.ndarray:
    return contexts // max(1, -(-n_contexts // n_shards))


def shard_bounds(number: int, n_shards: int, n_contexts: int) -> tuple[int, int]:
    width = max(1, -(-n_contexts // n_shards))
    return number * width, min(n_contexts, (number + 1) * width)
