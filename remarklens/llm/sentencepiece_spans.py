"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A text is first normalised through the character map compiled into the model:
at each position the longest mapped prefix is replaced, and the source position
of every normalised character is recorded. The normalised text is cut before
each word marker; since no piece reaches across such a cut, words are encoded
once and their ids reused. The lengths of the pieces then run along the
recorded alignment and give the byte span of each piece in the original text.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from remarklens.session import let_workers_import

MARK = "▁"
CACHED_WORDS = 600_000


class CharacterMap:
    """The model's compiled character map: a double-array trie of byte strings and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.replacements = blob[4 + size :]
        self.heads: dict[str, bool] = {}

    def longest_prefix(self, data: bytes) -> tuple[int, int, str]:
        """(bytes walked in the trie, length of the longest mapped prefix, its replacement)."""
        # A unit holds the byte that leads to it, whether a value hangs below it, and the offset to its children.
        node, walked, size, new = 0, 0, 0, ""
        node ^= self._below(self.units[0])
        for byte in data:
            unit = self.units[node ^ byte] if node ^ byte < len(self.units) else 0
            if unit & 0x800000FF != byte or not byte:
                break
            node = node ^ byte ^ self._below(unit)
            walked += 1
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                size, new = walked, self.replacements[start : self.replacements.index(b"\0", start)].decode()
        return walked, size, new

    @staticmethod
    def _below(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _is_head(self, char: str) -> bool:
        """Whether a mapped string can begin with ``char``."""
        if char not in self.heads:
            self.heads[char] = self.longest_prefix(char.encode())[0] == len(char.encode())
        return self.heads[char]

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The mapped text and the source position of each of its characters (None: all unchanged)."""
        heads = [c for c in set(text) if self._is_head(c)] if self.units else []
        if not heads:
            return text, None
        head = re.compile("[" + "".join(map(re.escape, heads)) + "]")
        out, sources, done = [], [], 0
        while found := head.search(text, done):
            at = found.start()
            _, size, new = self.longest_prefix(text[at : at + 32].encode())
            taken = len(text[at : at + 32].encode()[:size].decode()) if size else 1
            new = new if size else text[at]
            out += [text[done:at], new]
            sources += [np.arange(done, at), np.full(len(new), at)]
            done = at + taken
        out.append(text[done:])
        sources.append(np.arange(done, len(text)))
        return "".join(out), np.concatenate(sources)


class SpanEncoder:
    """Encodes whole texts with begin and end ids exactly as the sentencepiece library does."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        rules = spec.normalizer_spec
        pieces = [p.piece for p in spec.pieces]
        self.by_word = (
            rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces
            and not spec.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in p.lstrip(MARK) for p in pieces)
            and not any(p.type == p.USER_DEFINED for p in spec.pieces)
        )
        if not self.by_word:
            raise ValueError("the model's pieces can reach across words; only models that keep white space at the head of a piece are supported")
        self.map = CharacterMap(rules.precompiled_charsmap)
        plain = [p.type in (p.NORMAL, p.USER_DEFINED, p.UNUSED) for p in spec.pieces]
        self.piece_bytes = np.array([len(p.replace(MARK, " ").encode()) if ok else p.startswith("<0x") for p, ok in zip(pieces, plain)], dtype=np.int64)
        self.begin, self.end = (struct.pack("<I", i) for i in (self.library.bos_id(), self.library.eos_id()))
        self.cache: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.cache))
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list(words)
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self.cache[word] = array("I", ids).tobytes()
        # The library gives no piece for an empty text, but a blank that ends a text is a marker of its own.
        self.cache[""] = struct.pack("<I", self.library.piece_to_id(MARK))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian 32-bit integers, begin and end included."""
        for start in range(0, len(texts), 256):
            cut = [self._cut(self.map.normalise(t)[0]) for t in texts[start : start + 256]]
            self._learn(set().union(*cut))
            for words in cut:
                yield b"".join([self.begin, *map(self.cache.__getitem__, words), self.end])

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The text cut at each blank that follows a non-blank; further blanks stay at the head of their word."""
        if not text:
            return []
        if "  " not in text and text[0] != " ":
            return text.split(" ")
        return [m[1:] for m in re.findall(" +[^ ]*", " " + text.replace(MARK, " "))]

    def spans(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end byte of every id in the original text; control ids have an empty span."""
        ids_ = np.frombuffer(ids, "<u4")
        if not text:
            return np.zeros(len(ids_), np.int64), np.zeros(len(ids_), np.int64)
        normal, sources = self.map.normalise(text)
        if MARK in normal:  # a marker in the text itself is a blank to the encoder, but has more bytes
            sources = np.arange(len(text)) if sources is None else sources
            normal = normal.replace(MARK, " ")
        ends = np.cumsum(self.piece_bytes[ids_])
        begins = ends - self.piece_bytes[ids_]
        # The first piece starts with a marker that the text itself doesn't have.
        begins, ends = np.maximum(begins - 1, 0), np.maximum(ends - 1, 0)
        if sources is None:
            return begins, ends
        data = np.frombuffer(text.encode(), np.uint8)
        char_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        char_of_byte = np.repeat(np.arange(len(normal)), [len(c.encode()) for c in normal])
        source = np.append(sources, len(text))
        last = np.append(char_of_byte, len(normal))
        return char_at[source[last[begins]]], np.maximum.accumulate(char_at[source[last[ends]]])


FIELDS = {
    "ids": ("array<int>", pa.list_(pa.int32())),
    "begins": ("array<int>", pa.list_(pa.int32())),
    "ends": ("array<int>", pa.list_(pa.int32())),
    "decoded": ("string", pa.string()),
    "n_tokens": ("bigint", pa.int64()),
    "ids_sha256": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
    "covered_bytes": ("bigint", pa.int64()),
}


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    fields: tuple[str, ...] = ("ids", "begins", "ends"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text and decode it again; one row per row of ``docs``, in no shuffle.

    ``fields`` names the outputs: ``ids`` with begin and end id, the byte span
    ``begins``/``ends`` of every id in the text, the ``decoded`` text, their
    digests, ``n_tokens``, and ``covered_bytes``, the bytes of the text that the
    spans cover. A null text counts as empty: it has the begin and end id only.
    Repeated rows are encoded each time; other columns are ignored.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names. The model (well under a megabyte
    for 32,000 pieces) is sent to the executors once.
    """
    let_workers_import(docs.sparkSession)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = SpanEncoder(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            out = {f: [] for f in fields}
            for text, ids in zip(texts, encoder.encode(texts)):
                row = _outputs(encoder, text, ids, fields)
                for f in fields:
                    out[f].append(row[f])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(out[f], FIELDS[f][1]) for f in fields)], names=["id", *fields])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{f} {FIELDS[f][0]}" for f in fields)])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _outputs(encoder: SpanEncoder, text: str, ids: bytes, fields: tuple[str, ...]) -> dict:
    out: dict = {"n_tokens": len(ids) // 4}
    if "ids" in fields:
        out["ids"] = np.frombuffer(ids, "<u4").astype(np.int32)
    if {"begins", "ends", "covered_bytes"} & {*fields}:
        out["begins"], out["ends"] = encoder.spans(text, ids)
        out["covered_bytes"] = int((out["ends"] - out["begins"]).sum())
    if {"decoded", "decoded_sha256"} & {*fields}:
        out["decoded"] = encoder.library.decode(np.frombuffer(ids, "<u4").tolist())
        out["decoded_sha256"] = hashlib.sha256(out["decoded"].encode()).hexdigest()
    if "ids_sha256" in fields:
        out["ids_sha256"] = hashlib.sha256(ids).hexdigest()
    return out


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again.

    ``covered_bytes`` is the length of the text as covered by the pieces' spans.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_texts(docs, fields=("n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"))
