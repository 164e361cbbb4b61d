"""Groups and link counts are held against a comparison of all pairs."""

from __future__ import annotations

import re
from math import comb

import pytest

from remarklens.llm import jaccard_join
from remarklens.llm.jaccard_join import keep_one_of_each_group, least_matches, near_duplicate_groups


def sequences(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def by_hand(rows):
    """(class, links) of each document, from all pairs."""
    sets = {i: sequences(t) for i, t in rows}
    near = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    classes = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in classes:
                classes[node] = start
                waiting += near[node]
    return {i: (classes[i], len(near[i])) for i in sets}


@pytest.fixture
def rows(made_up):
    text = made_up(120, 1)
    found = [(i, " ".join(made_up(50, 100 + i))) for i in range(20)]
    for i in range(40):  # copies of one text, each with another word replaced, so that some pairs are near and some aren't
        changed = list(text)
        for at in range(i % 5):
            changed[(i * 7 + at * 31) % len(text)] = f"new{i}x{at}"
        found.append((100 + i, " ".join(changed)))
    found += [(200 + i, "Same text, TWICE and more often. " * 3) for i in range(5)]
    return [*found, (300, "two words"), (301, "Two words!"), (302, None), (303, ""), (304, "..."), (305, "word")]


@pytest.mark.parametrize("block_rows", [128, 7])
def test_equals_all_pairs(rows, documents, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)  # small blocks: a cluster takes many steps
    found = near_duplicate_groups(documents(rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == by_hand(rows)


def test_one_of_each_group_stays(rows, documents):
    frame = documents(rows)
    kept = keep_one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (c, _) in by_hand(rows).items() if i == c}


def test_odd_tables(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    twice = near_duplicate_groups(documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, None), (2, "other text")])).collect()
    assert sorted(map(tuple, twice)) == [(1, 1, 1), (1, 1, 1), (2, 2, 0), (2, 2, 0)]


def test_pruning_follows_the_posterior():
    for seen in (16, 64):
        least = least_matches(seen, 0.8, 1e-4)
        chance = [sum(comb(seen + 1, j) * 0.8**j * 0.2 ** (seen + 1 - j) for j in range(m + 1)) for m in (least - 1, least)]
        assert chance[0] < 1e-4 <= chance[1]
