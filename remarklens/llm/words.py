"""Words of many texts at once, as numpy arrays over one byte buffer.

The operators that look at every word of a corpus run inside Arrow tasks. They
take a column of texts in slices of about a megabyte, find all words of a slice
with a few array operations and hash each word to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def _byte_class(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)], dtype=np.int8)


# Letters, digits and everything beyond ASCII.
ALNUM_BYTES = _byte_class(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
# Everything but the space and the control characters tab to carriage return.
NONSPACE_BYTES = _byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, in order."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for runs of rows of about ``max_bytes``; a longer text is a run of its own."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(size, _FACTOR, dtype=np.uint64))
        down = np.cumprod(np.full(size, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64))
    return up, down


# One value per byte; upper-case ASCII letters share the value of their lower-case form.
_BYTE_VALUES = mix(np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint64) + np.uint64(_FACTOR))


def words(texts: pa.Array, word_bytes: np.ndarray = ALNUM_BYTES) -> Words:
    """Hashes of the maximal runs of ``word_bytes`` in each text, ASCII letters lower-cased.

    A null text has no words. Two different words share a hash with
    probability 2**-64.
    """
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    ends = np.frombuffer(closed.buffers()[1], dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    if not len(closed) or ends[-1] == ends[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(closed) + 1, np.int64))
    data = np.frombuffer(closed.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    inside = word_bytes[data]
    edge = np.diff(inside, prepend=np.int8(0))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, ends - ends[0]))


def sequence_digests(found: Words) -> np.ndarray:
    """Two 64-bit digests (rows) of each text's words in order; 0 for a text without words."""
    out = np.zeros((2, len(found.first) - 1), dtype=np.uint64)
    filled = np.diff(found.first) > 0
    if filled.any():
        starts = found.first[:-1][filled]
        place = (np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))).astype(np.uint64)
        for row, factor in zip(out, (_FACTOR, 0xC2B2AE3D27D4EB4F)):
            row[filled] = np.add.reduceat(mix(found.hashes + place * np.uint64(factor)), starts)
    return out
