"""Periodic runs are held against a version that tries every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from remarklens.llm.periodic_runs import collapse_periodic_runs, run_digests


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying all periods from each word on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def odd_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices("ab" if i % 2 else "abcd", k=rng.randint(0, 90))) for i in range(150)}
    for i in range(150, 260):  # made-up texts that repeat a few words, with a changed word here and there
        period = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        words = [*rng.choices("xyz", k=rng.randint(0, 9)), *(period * rng.randint(1, 9)), *rng.choices("ab", k=4)]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    long = [str(n) for n in range(3000)]
    return texts | {
        300: None,
        301: "",
        302: " \n\t ",
        303: "again " * 5000,
        304: " ".join([*long, *long, "end"]),
        305: "a b A a b " * 6,
        306: "ab\tba\n" * 7,
        307: " ".join("ababa" * 2 + "ababb" * 3 + "aab" * 5),
    }


@pytest.mark.parametrize("least", [12, 4])
def test_equals_trying_everything(odd_texts, documents, least):
    frame = documents([*odd_texts.items(), (303, odd_texts[303])]).withColumnRenamed("key", "runs").repartition(3)
    found = collapse_periodic_runs(frame, min_words=least)
    assert found.columns == [*[c for c in frame.columns if c != "runs"], "n_words", "runs"]
    rows = found.collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        text = odd_texts[row["doc_id"]]
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 5000, 1)] if row["doc_id"] == 303 else plain_runs(words, least)
        assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == (None if text is None else " ".join(w for i, w in enumerate(words) if i not in gone))


def test_digests_name_the_longest_run(documents):
    rows = {1: "say it " * 8 + "x " + "one two three " * 5 + "end", 2: None, 3: "a " * 12 + "b " * 12}
    found = {r["doc_id"]: r for r in run_digests(collapse_periodic_runs(documents(list(rows.items())))).collect()}
    assert found[1][1:6] == (2, 0, 16, 2, 8000)
    assert found[1]["runs_sha256"] == hashlib.sha256(b"0,16,2\n17,15,3\n").hexdigest()
    assert found[1]["collapsed_sha256"] == hashlib.sha256(b"say it x one two three end").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2][1:] == (0, None, None, None, None, empty, empty)
    assert found[3][1:6] == (2, 0, 12, 1, 12000)
    assert collapse_periodic_runs(documents([])).count() == 0
