"""Licenses that texts name or quote, found by ordered signature rules.

All words of a text are looked up among the first words of the rules, and only
the rules whose first word is there are tried. Where detections overlap, one
that lies inside that of an earlier rule is dropped.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.llm.license_rules import RULES
from remarklens.llm.text_columns import with_text_columns
from remarklens.llm.words import words

# Short names whose every mention is reported, also inside a longer detection.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Words in lower case, blanks for all else; bytes beyond ASCII belong to words.
_PLAIN = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))
_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
_FIELDS = "n_words long, mentions array<struct<label:string,first_word:long,n_words:long>>, licenses array<struct<label:string,first_word:long,n_words:long>>"


class Rule(NamedTuple):
    order: int
    label: str
    pattern: re.Pattern


@lru_cache(maxsize=4)
def _rules(signatures: tuple[tuple[str, str], ...]) -> dict[bytes, list[Rule]]:
    """The rules by their first word."""
    by_word: dict[bytes, list[Rule]] = {}
    for order, (label, signature) in enumerate(signatures):
        by_word.setdefault(signature.split(" ")[0].encode(), []).append(Rule(order, label, re.compile(b"(?<= )%b(?= )" % signature.encode())))
    return by_word


def parse_rules(text: str) -> tuple[tuple[str, str], ...]:
    """(label, regular expression) of each line."""
    return tuple(tuple(line.split(maxsplit=1)) for line in text.strip().splitlines())


def _detections(text: bytes, rules: list[Rule]) -> list[tuple[int, str, int, int]]:
    """(rule, label, first word, words) of every match in words that one blank parts and surrounds."""
    found = [(rule.order, rule.label, m.start(), m.end()) for rule in rules for m in rule.pattern.finditer(text)]
    if not found:
        return []
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    first, last = (np.searchsorted(blanks, [f[i] for f in found]) for i in (2, 3))
    return [(order, label, a - 1, b - a + 1) for (order, label, _, _), a, b in zip(found, first.tolist(), last.tolist())]


def outermost(found: list[tuple[int, str, int, int]], n_words: int) -> list[tuple[int, str, int, int]]:
    """``found`` without the detections that lie inside one of an earlier rule."""
    kept = []
    reach = np.zeros(n_words + 1, np.int64)  # how far detections that begin here or before go
    for order in sorted({f[0] for f in found}):
        own = [f for f in found if f[0] == order]
        kept += [f for f in own if reach[f[2]] < f[2] + f[3]]
        np.maximum.at(reach, [f[2] for f in own], [f[2] + f[3] for f in own])
        np.maximum.accumulate(reach, out=reach)
    return sorted(kept, key=lambda f: (f[2], f[0]))


def _places(found: list[list[tuple[int, str, int, int]]]) -> pa.Array:
    return pa.array([[{"label": f[1], "first_word": f[2], "n_words": f[3]} for f in own] for own in found], pa.list_(_PLACE))


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: str = RULES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with ``licenses``, the detections of each text, and ``mentions``, all places of the ``phrases``.

    Both are lists of (label, first word from 0, words), in order of their place.
    Words are runs of ASCII letters, digits and characters beyond ASCII, compared in
    lower case (A-Z). A line of ``rules`` has a label and a regular expression over
    words one blank apart, whose first word is plain. ``phrases`` come after all rules,
    and their places are in ``mentions`` even if a longer detection holds them.

    ``n_words`` counts the words. A null or empty text has none, and empty lists.
    Texts are read whole. Columns with the names of new ones are replaced.
    """
    signatures = parse_rules(rules)
    plain = tuple((label, re.escape(phrase)) for phrase, label in phrases.items())

    def work(texts: pa.Array) -> list[pa.Array]:
        by_word = _rules(signatures + tuple((label, phrase.replace("\\ ", " ")) for label, phrase in plain))
        first_words = list(by_word)
        found = words(texts)
        keys = words(pa.array([w.decode() for w in first_words])).hashes
        order = np.argsort(keys)
        at = np.minimum(np.searchsorted(keys[order], found.hashes), len(keys) - 1)
        hits = np.flatnonzero(keys[order][at] == found.hashes)
        present: dict[int, set[int]] = {}
        for text, word in zip(np.searchsorted(found.first, hits, side="right") - 1, order[at[hits]]):
            present.setdefault(int(text), set()).add(int(word))
        mentions, licenses = [[] for _ in texts], [[] for _ in texts]
        n_words = np.diff(found.first)
        for text, own in present.items():
            joined = b" %b " % b" ".join(texts[text].as_py().encode().translate(_PLAIN).split())
            everything = _detections(joined, [rule for word in own for rule in by_word[first_words[word]]])
            mentions[text] = sorted((f for f in everything if f[0] >= len(signatures)), key=lambda f: f[2])
            licenses[text] = outermost(everything, int(n_words[text]))
        return [pa.array(n_words), _places(mentions), _places(licenses)]

    return with_text_columns(docs, text_col, _FIELDS, work)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses every document names, and where the common short names stand.

    ``score`` grows with the longest detection: one word leaves half of the doubt,
    and each further word halves it again.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    base, every = F.col("mentions.label"), F.concat("mentions.label", "licenses.label")
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        (1 - F.pow(F.lit(0.5), F.coalesce(F.array_max("licenses.n_words"), F.lit(0)))).alias("score"),
    )
