"""Fingerprints, the order of neighbours, and the search within a radius."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from remarklens.llm.fingerprints import count_within, edit_sensitivity, fingerprints


def test_similar_texts_differ_in_few_bits(made_up):
    text = made_up(200, 1)
    near = [*text[:100], "changed", *text[101:]]
    own, copy, close, other, empty = fingerprints(pa.array([" ".join(t) for t in (text, text, near, made_up(200, 2), [])]))
    assert own == copy and empty == 0
    assert np.bitwise_count(own ^ close) <= 8 < 18 <= np.bitwise_count(own ^ other)


def test_edited_text_takes_the_head_of_the_next(made_up, documents):
    rows = [(i * 3, " ".join(made_up(i % 7 * 5, i))) for i in range(40)] + [(500, None), (501, "é" * 10), (502, "x")]
    found = {r["doc_id"]: r for r in edit_sensitivity(documents(rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, other = fingerprints(pa.array([text, following]))
        assert found[i]["near_next"] == 1 - int(own ^ other).bit_count() / 64


def test_odd_tables(documents):
    assert edit_sensitivity(documents([])).count() == 0
    assert edit_sensitivity(documents([(1, "a b c")])).first()["near_next"] == 1
    assert edit_sensitivity(documents([(1, "a b c")] * 3)).count() == 3


def test_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(1 << 63), 1 << 63, 20)
    stored = [int(b) for b in base]
    for b in base:
        for _ in range(10):
            flips = rng.choice(63, rng.integers(0, 7), replace=False)
            stored.append(int(b) ^ sum(1 << int(f) for f in flips))
    frame = spark.createDataFrame([(f,) for f in stored] + [(None,)], "fingerprint long")
    asked = spark.createDataFrame([(int(b),) for b in base[:10]], "fingerprint long")
    found = {r["fingerprint"]: r["n_within"] for r in count_within(asked, frame).collect()}
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3
    assert found == {int(b): sum(near(int(b), s) for s in stored) for b in base[:10]}
