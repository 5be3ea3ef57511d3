"""Shards chosen by a weighted tree, on small rows that the tests make up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import sharding

KEYS = np.random.default_rng(7).integers(0, 2**63, 40_000).astype(np.uint64)


def test_each_level_takes_the_best_draw():
    tree = {"a": {"x": {0: 1.0, 1: 2.0}, "y": {2: 1.0}}, "b": {"z": {3: 4.0, 4: 0.0}}}
    for key, shard in zip(KEYS[:300], sharding.choose_shards(KEYS[:300], tree).tolist()):
        node, path = tree, ""
        while isinstance(node, dict):
            name = min((c for c in node if sharding.weight_of(node[c])),
                       key=lambda c: sharding.draw(np.array([key]), f"{path}/{c}", sharding.weight_of(node[c]))[0])
            node, path = node[name], f"{path}/{name}"
        assert shard == name


def test_shards_fill_by_weight():
    tree = {"a": {"x": {0: 1.0, 1: 2.0}, "y": {2: 1.0}}, "b": {"z": {3: 4.0, 4: 0.0}}}
    counts = Counter(sharding.choose_shards(KEYS, tree).tolist())
    assert {s: round(8 * n / len(KEYS), 1) for s, n in counts.items()} == {0: 1.0, 1: 2.0, 2: 1.0, 3: 4.0}


def test_rows_move_only_where_weights_change():
    tree = sharding.even_tree(4, 5, 2)
    before = sharding.choose_shards(KEYS, tree)
    grown = sharding.choose_shards(KEYS, tree | {"new": {"rack": {40: 1.0}}})
    assert set(grown[grown != before].tolist()) == {40}
    assert abs((grown == 40).mean() - 1 / 41) < 0.005
    tree["region 1"] = tree["region 1"] | {"rack 0": {10: 1.0, 11: 3.0}}
    heavier = sharding.choose_shards(KEYS, tree)
    region = lambda shards: shards // 10
    assert set(region(heavier)[region(heavier) != region(before)].tolist()) == {1}
    moved = (region(before) == 1) & (heavier != before)
    assert set(heavier[moved].tolist()) == {10, 11}  # the heavier rack
    assert set(heavier[moved & (before < 12)].tolist()) == {11}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 3 == 0 else i // 2, f"t{i}", i, "old", 5) for i in range(3000)]  # a third shares the null key
    return spark.createDataFrame(rows, "doc_id long, text string, slot long, shard string, size int").repartition(7)


def test_slots_have_no_gaps(spark, docs):
    assigned = sharding.assign_shards(docs, sharding.even_tree(2, 2, 2))
    rows = sharding.number_slots(assigned).collect()
    assert sorted(r.text for r in rows) == sorted(f"t{i}" for i in range(3000))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.doc_id].add(r.shard)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert set(map(len, homes.values())) == {1}
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0), sharding.even_tree(1, 1, 1))).count() == 0


def test_a_tree_without_weight_is_an_error():
    with pytest.raises(ValueError):
        sharding.choose_shards(KEYS, {"a": {"x": {0: 0.0}}})
