"""Matches are held against a plain search for every ten-word window."""

from __future__ import annotations

import hashlib
import re

import pytest

from pyspark.sql import functions as F

from remarklens.llm.decontamination import decontaminate, find_matches, summarise

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text, items):
    found = split(text)
    hit, hit_items = set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(10, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == own[start : start + size]:
                    hit.update(range(at, at + size))
                    hit_items.add(str(item))
    return len(found), len(hit), len(hit_items), hashlib.sha256(",".join(sorted(hit_items)).encode()).hexdigest(), bool(hit)


@pytest.fixture
def case(made_up, spark, documents):
    long, other = made_up(30, 1), made_up(14, 2)
    items = [(1, " ".join(long)), (20, " ".join(long[5:18])), (3, "Ünique Short item"), (4, "..."), (5, None), (None, "no id"), (6, " ".join(other)), (7, "ab " * 15)]
    noise = made_up(60, 3)
    docs = [
        (1, " ".join(noise[:9] + long[3:17] + noise[9:20])),
        (2, " ".join(noise[:20] + long[:9])),  # one word short of a window
        (3, "An Ünique, short; ITEM!"),
        (4, None),
        (5, ""),
        (6, " ".join(long[20:]) + " / " + " ".join(other).upper() + " " + " ".join(other)),
        (7, " ".join(noise)),
        (8, "ab " * 40),
        (9, " ".join(long[:5])),
        (10, " ".join(long[5:])),  # the passage goes on in the next document, which is no match of both
        (10, " ".join(long[5:])),
    ]
    return docs, items, documents(docs), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_equals_a_plain_search(case, max_bytes):
    docs, items, frame, benchmark = case
    # A row with the id of others, but the text of document 1.
    docs = [*docs, (10, next(t for i, t in docs if i == 1))]
    frame = frame.unionByName(frame.filter("doc_id = 1").withColumn("doc_id", F.lit(10).cast(frame.schema["doc_id"].dataType)))
    items = [i for i in items if i[0] is not None]
    found = summarise(find_matches(frame, benchmark, max_bytes=max_bytes)).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, found.collect())) == sorted((i, *by_hand(t, items)) for i, t in docs)


def test_longest_match_and_its_place(case):
    _, _, frame, benchmark = case
    match = find_matches(frame.filter("doc_id = 1"), benchmark.filter("item_id = 1")).first()["matches"]
    assert [tuple(m) for m in match] == [(9, 14, "1")]


def test_affected_documents_go(case):
    docs, _, frame, benchmark = case
    kept = decontaminate(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 5, 7, 9}
    assert decontaminate(frame, benchmark.limit(0)).count() == len(docs)
    assert decontaminate(frame.limit(0), benchmark).count() == 0
