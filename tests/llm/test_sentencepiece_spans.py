"""Encoding must equal the library's own, and spans must tile the text."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from remarklens.llm.sentencepiece_spans import CharacterMap, SpanEncoder, encode_texts

TEXTS = [
    "", " ", "   ", "a ", " a", "  two  blanks  ", "line\nbreaks \n and\ttabs", "x" * 3000, "é 日本語 \U0001f600",
    "a▁b ▁", "<s> is no control token </s>", "nul\x00byte", "Plain words, and more of them.", "a b " * 2000,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library(model):
    encoder = SpanEncoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text[:40])


def test_spans_tile_the_original_bytes(model):
    encoder = SpanEncoder(model)
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        begins, ends = encoder.spans(text, ids)
        assert begins[0] == 0 and ends[-1] == len(text.encode())
        assert (begins[1:] == ends[:-1]).all()


def test_a_span_holds_its_piece(model):
    encoder = SpanEncoder(model)
    text = "Plain words, and more."
    ids = next(encoder.encode([text]))
    begins, ends = encoder.spans(text, ids)
    for piece, begin, end in zip(np.frombuffer(ids, "<u4").tolist()[1:-1], begins[1:], ends[1:]):
        assert encoder.library.id_to_piece(piece).replace("▁", " ").strip() == text.encode()[begin:end].decode().strip()


def test_character_map_takes_the_longest_prefix():
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
    mapping = CharacterMap(spec.precompiled_charsmap)
    for text in ("ﬁ Ⅷ ｱ x", "ｶﾞギ①½", "plain", "Ǻ ﷺ"):
        expected, places = normaliser.normalize(text, with_offsets=True)
        normal, sources = mapping.normalise(text)
        assert "▁" + normal.replace(" ", "▁") == expected
        assert list(range(len(text)) if sources is None else sources) == places[1:-1]


def test_rows(documents):
    rows = encode_texts(documents([(1, "a b"), (2, None), (2, None)]), fields=("ids", "n_tokens", "decoded", "decoded_sha256")).collect()
    assert len(rows) == 3
    found = {r["doc_id"]: r for r in rows}
    assert found[1]["decoded"] == "a b" and found[1]["n_tokens"] == len(found[1]["ids"])
    assert found[2]["ids"] == [1, 2] and found[2]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()
    assert encode_texts(documents([]), fields=("ids",)).count() == 0
