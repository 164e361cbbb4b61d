"""Scores are held against a plain model counted in dictionaries."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from remarklens.llm import ngram_model
from remarklens.llm.ngram_model import score_texts
from remarklens.llm.ngram_trie import DISCOUNT, EliasFano, successor


@pytest.mark.parametrize("highest", [3, 1000, 10**7])
def test_elias_fano_returns_its_values(highest):
    values = np.sort(np.random.default_rng(1).integers(0, highest, 3000))
    sequence = EliasFano.of(values)
    at = np.random.default_rng(2).permutation(3000)
    assert (sequence.get(at, int(values[-1])) == values[at]).all()


def test_successor_in_ranges():
    values = np.array([1, 4, 9, 2, 3, 5, 8])
    at, found = successor(values, np.array([0, 0, 3, 3, 2]), np.array([3, 3, 7, 7, 2]), np.array([4, 10, 4, 8, 1]))
    assert at.tolist() == [1, 3, 5, 6, 2] and found.tolist() == [True, False, False, True, False]


def plain_scores(texts: dict, training: list, min_count: int):
    """(tokens, known, base score, score) by interpolated absolute discounting over n-grams that occur ``min_count`` times."""
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counted = [[*(t or "").lower().split(), None] for t in training]
    every = [Counter(tuple(t[i : i + n]) for t in counted for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    kept = [{g: c for g, c in every[0].items() if c >= min_count}]
    for n in (1, 2):
        kept.append({g: c for g, c in every[n].items() if c >= min_count and g[1:] in kept[-1] and g[:-1] in kept[-1]})
    total, types = sum(every[0].values()), len(every[0])
    for i, own in tokens.items():
        base = score = 0.0
        for at, word in enumerate(own):
            chance = (every[0][(word,)] + 0.5) / (total + 0.5 * (types + 1))
            base += math.log10(chance)
            for n in (1, 2):
                context = tuple(own[at - n : at])
                if at >= n and context in kept[n - 1]:
                    followers = sum(c - DISCOUNT for g, c in kept[n].items() if g[:-1] == context)
                    count = kept[n - 1][context]
                    chance = max(kept[n].get((*context, word), 0) - DISCOUNT, 0) / count + (1 - followers / count) * chance
            score += math.log10(chance)
        yield i, len(own), sum((w,) in every[0] for w in own), base, score


@pytest.mark.parametrize("options", [{}, {"min_count": 2}])
@pytest.mark.parametrize("partitions", [1, 5])
def test_equals_a_plain_model(made_up, documents, partitions, options, monkeypatch):
    """By default n-grams that occur once count as well. With five partitions the model has several shards."""
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 2000 if partitions == 5 else 1 << 26)
    vocabulary = made_up(40, 1)
    rng = np.random.default_rng(3)
    rows = {i: " ".join(rng.choice(vocabulary, rng.integers(1, 60))) for i in range(60)}
    rows |= {100: None, 101: "", 102: "Unknown words\tonly", 103: " ".join(vocabulary[:9]) * 2, 104: " \n "}
    training = documents([(i, t) for i, t in rows.items() if i % 4]).repartition(partitions)
    expected = {r[0]: r[1:] for r in plain_scores(rows, [t for i, t in rows.items() if i % 4], options.get("min_count", 1))}
    for row in score_texts(documents(list(rows.items())), training, **options).collect():
        n_tokens, n_known, base, score = expected[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"]) == (n_tokens, n_known)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(score, abs=2e-3 * n_tokens)  # stored logarithms are rounded


def test_without_training_rows(documents):
    row = score_texts(documents([(1, "a b")]), documents([])).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0.0, 0.0)
    assert score_texts(documents([]), documents([(1, "a b")])).count() == 0


def test_too_many_ngrams_raise_an_error(made_up, documents, monkeypatch):
    monkeypatch.setattr(ngram_model, "MOST_NODES", 50)
    with pytest.raises(OverflowError, match="min_count"):
        score_texts(documents([]), documents([(1, " ".join(made_up(200, 1)))]))
