"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo xu ya zi cho sta dri".split()


@pytest.fixture
def made_up():
    """A function that makes up ``n`` words, always the same for a seed."""

    def words(n: int, seed: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]

    return words


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of (doc_id, text), with columns whose names operators also use inside."""

    def frame(rows):
        full = [(i, t, "en", "s", len(t or ""), 1, "x", None) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, id int, key string, version string")

    return frame
