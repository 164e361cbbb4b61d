"""Packing and the laws that shards must keep."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from remarklens.llm.sharding import CapacityTree, best_fit_decreasing, pack, shard_documents


def test_tree_finds_the_tightest_capacity():
    rng = random.Random(1)
    tree, held = CapacityTree(8), []
    for i in range(500):
        if held and rng.random() < 0.5:
            size = rng.randint(0, 255)
            fitting = [c for c in held if c >= size]
            found = tree.take_tightest(size)
            assert (found[0] if found else None) == min(fitting, default=None)
            if found:
                held.remove(found[0])
        else:
            held.append(rng.randint(0, 255))
            tree.add(held[-1], i)


def test_best_fit_by_hand():
    # 7 | 5 | 4 4 | then 3 goes to the 7 and 2 2 to the 5 (capacity 10)
    assert best_fit_decreasing([7, 5, 4, 4, 3, 2, 2], 10) == [0, 1, 1, 2, 0, 2, 2]
    assert best_fit_decreasing([], 10) == []
    assert best_fit_decreasing([25, 1], 10) == [0, 1]


@pytest.mark.parametrize("n_bins", [1, 2, 5])
def test_bins_are_nearly_equal(n_bins):
    rng = random.Random(2)
    sizes = [rng.randint(1, 100) for _ in range(400)]
    total = Counter()
    for size, bin_id in zip(sizes, pack(sizes, n_bins)):
        total[bin_id] += size
    assert len(total) == n_bins and max(total.values()) <= 1.01 * sum(sizes) / n_bins + 1


def test_a_large_item_leaves_the_others_even():
    bins = pack([1000] + [1] * 30, 4)
    assert sorted(Counter(bins).values()) == [1, 10, 10, 10]


def test_documents(documents):
    rows = [(i, "t" * (i % 50)) for i in range(400)] + [(1000 + i, "copy " * 10) for i in range(200)] + [(2000, None), (2000, None)]
    found = shard_documents(documents(rows), n_shards=7, items_per_shard=8).collect()
    assert len(found) == len(rows)
    shards, group = defaultdict(list), defaultdict(set)
    for r in found:
        shards[r["shard"]].append(r["slot"])
        group[r["text_crc32"]].add(r["shard"])
    assert set(shards) <= set(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(places) == 1 for places in group.values())
    assert {r["size"] for r in found if r["doc_id"] == 2000} == {16}
    assert shard_documents(documents([])).count() == 0
