"""Shards: nearly equal sizes, round trips and small moves.  All rows are made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tripworks.llm import sharding


def shard_bytes(docs):
    sizes = Counter()
    for r in docs.collect():
        sizes[r.shard] += len((r.text or "").encode()) + 16
    return sizes


def test_shards_keep_all_rows_and_move_few(spark, tmp_path):
    rows = [(k, "é" * (k * 37 % 400) if k % 50 else None, f"s{k % 3}", "x") for k in range(3000)] + [(7, "again", "s", "x"), (None, "no id", "s", "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string").repartition(3)
    path = f"{tmp_path}/shards"
    sharding.write_shards(docs, path, shards=8, slots=512)
    first = sharding.read_shards(spark, path)
    bag = lambda found: Counter((r.doc_id, r.text, r.source) for r in found.collect())
    assert bag(first) == Counter((a, b, c) for a, b, c, _ in rows)
    sizes = shard_bytes(first)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    places = defaultdict(list)
    for r in sharding.with_places(first.select("doc_id", "slot", "shard"), sharding.shard_map(spark, path)).collect():
        places[r.shard].append(r.place)
    assert all(sorted(found) == list(range(len(found))) for found in places.values())

    moved = sharding.rebalance_shards(spark, path, 9)
    grown = sharding.read_shards(spark, path)
    assert 0 < moved < 512 / 9 * 1.5
    assert bag(grown) == bag(first)
    sizes = shard_bytes(grown)
    assert set(sizes) == set(range(9)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert sharding.rebalance_shards(spark, path, 5) > 0
    assert bag(sharding.read_shards(spark, path)) == bag(first)
    assert set(shard_bytes(sharding.read_shards(spark, path, version=1))) == set(range(8))


def test_map_of_few_and_no_documents(spark, tmp_path):
    owners = sharding.edited_map(np.array([5, 0, 0, 9, 0, 0]), 3)
    assert sorted(Counter(owners.tolist())) == [0, 1, 2]
    sharding.write_shards(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", shards=2, slots=8)
    assert sharding.read_shards(spark, f"{tmp_path}/none").count() == 0
