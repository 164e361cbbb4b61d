"""Texts rearranged for fill-in-the-middle training: the middle moves to the end, behind what follows it.

Where a text can be cut depends on its characters. Every byte falls into one of
four classes, by what ends with it: nothing, a character, a word or a line. A
wavelet matrix over the classes answers how many units end before any place
(a sum of ranks) and where a given one ends (bisection on those sums), for all
texts of a slice at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.text_columns import with_text_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The lowest class that ends a unit: a line's end also ends a word and a character.
UNITS = {"character": 1, "word": 2, "line": 3}


def byte_classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What ends with each byte of texts that are stored one after another and end before ``ends``.

    A word takes the blanks behind it along, up to a line feed, and a line its line feed. Text ends end everything.
    """
    following = np.append(data[1:], 0)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    classes = np.where((following & 0xC0) == 0x80, 0, 1).astype(np.uint8)
    classes[blank & ~np.append(blank[1:], False)] = 2
    classes[data == 0x0A] = 3
    classes[ends[np.diff(ends, prepend=0) > 0] - 1] = 3
    return classes


class WaveletMatrix:
    """Classes 0 to 3 as two rows of bits: the high bits in order, the low bits with those of the high zeros first."""

    def __init__(self, classes: np.ndarray):
        high = classes >> 1
        self.zeros = len(classes) - int(high.sum())
        low = np.concatenate([classes[high == 0], classes[high == 1]]) & 1
        self.rows = [self._packed(high), self._packed(low)]

    @staticmethod
    def _packed(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        packed = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
        return packed, np.append(0, counts[:-1])

    def _ones(self, row: int, at: np.ndarray) -> np.ndarray:
        """How many bits of a row are set before ``at``."""
        packed, before = self.rows[row]
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the classes before ``at`` are ``value``."""
        ones = self._ones(0, at)
        start, end = (self.zeros, self.zeros + ones) if value >> 1 else (0, at - ones)
        set_ = self._ones(1, end) - self._ones(1, np.full_like(at, start))
        return set_ if value & 1 else end - start - set_

    def ended(self, lowest: int, at: np.ndarray) -> np.ndarray:
        """How many units of the class ``lowest`` and above end before ``at``."""
        return sum(self.rank(value, at) for value in range(lowest, 4))

    def find(self, lowest: int, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` to ``high`` before which ``wanted`` units have ended."""
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = self.ended(lowest, middle) < wanted
            low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
        return low


def _rearranged(unit: int, markers: tuple[str, str, str]):
    """A function for (texts, two numbers, whether to rearrange, whether the suffix goes first)."""
    pre, suf, mid = (m.encode() for m in markers)

    def work(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], chosen: np.ndarray, suffix_first: np.ndarray) -> list[pa.Array]:
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
        starts = np.append(0, ends[:-1])
        matrix = WaveletMatrix(byte_classes(np.frombuffer(b"".join(raw), np.uint8), ends)) if ends[-1] else None
        if matrix is None:
            n = prefix = middle = np.zeros(len(raw), np.int64)
            cuts = [n, n]
        else:
            before = matrix.ended(unit, starts)
            n = matrix.ended(unit, ends) - before
            places = np.sort(np.stack([d % (n + 1) for d in draws]), axis=0)
            cuts = [matrix.find(unit, before + p, starts, ends) for p in places]
            characters = [matrix.ended(1, at) for at in (starts, *cuts)]
            prefix, middle = characters[1] - characters[0], characters[2] - characters[1]
            cuts = [cut - starts for cut in cuts]
        output, form = [], []
        for text, a, b, use, first in zip(raw, *(c.tolist() for c in cuts), chosen.tolist(), suffix_first.tolist()):
            if not use or not text or pre in text or suf in text or mid in text:
                form.append("plain")
                output.append(text)
            elif first:
                form.append("spm")
                output.append(b"".join((suf, text[b:], pre, text[:a], mid, text[a:b])))
            else:
                form.append("psm")
                output.append(b"".join((pre, text[:a], suf, text[b:], mid, text[a:b])))
        plain = np.array([f == "plain" for f in form], bool)
        return [
            pa.array(n),
            pa.array(form, pa.string()),
            pa.array(prefix, mask=plain),
            pa.array(middle, mask=plain),
            pa.array(output, pa.binary()).cast(pa.string()),
        ]

    return work


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE),
) -> DataFrame:
    """``docs`` with ``output``, the text cut at two places and put together in another order.

    ``n`` is the number of units of the text, lines, words or characters; both cuts
    stand between units, and any of the three parts can be empty. ``form`` tells the
    order: ``psm`` for prefix, suffix, middle, ``spm`` for suffix, prefix, middle, each
    behind its marker, or ``plain`` for the text as it was. ``prefix_chars`` and
    ``middle_chars`` are sizes in code points, null in plain texts.

    Cuts and form follow from the id and ``seed`` alone, so a second run gives the
    same. ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these as
    ``spm``. A null or empty text, and one that has a marker in it already, stays plain
    with an output equal to the text ('' for null). A null id draws like an empty one;
    rows of one id draw alike. Columns with the names of new ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    fields = "n long, form string, prefix_chars long, middle_chars long, output string"
    rearranged = _rearranged(UNITS[unit], markers)

    def work(texts: pa.Array, numbers: pa.Array) -> list[pa.Array]:
        first, second, use, order = numbers.flatten().to_numpy().reshape(-1, 4).T
        return rearranged(texts, (first, second), use % 100 < percent, order % 100 < suffix_first_percent)

    return with_text_columns(docs, text_col, fields, work, draws)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that an ``output`` was made from; a null text comes back empty."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and put together for fill-in-the-middle training, with checksums of the result and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = fill_in_middle(docs)
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
