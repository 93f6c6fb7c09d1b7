"""Shards of a weighted hash tree against a plain descent, and what moves when weights change."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from regstream.llm.sharding import even_tree, home, shard_documents, with_new_region
from regstream.operators.storage import write_partitioned


def plain_home(key: int, tree: dict) -> tuple:
    start = xxhash.xxh64(key.to_bytes(8, "little", signed=True), seed=42).intdigest()

    def winner(weights: dict[str, float]) -> str:
        def draw(path):
            even = ((xxhash.xxh64(path.encode(), seed=start).intdigest() >> 12) + 0.5) / 2 ** 52
            return -math.log(even) / weights[path]
        return min((p for p in weights if weights[p]), key=draw)

    region = winner({r: sum(sum(s.values()) for s in racks.values()) for r, racks in tree.items()})
    rack = winner({f"{region}/{k}": sum(s.values()) for k, s in tree[region].items()}).split("/")[1]
    shard = winner({f"{region}/{rack}/{s}": w for s, w in tree[region][rack].items()}).split("/")[2]
    return region, rack, int(shard)


def homes(spark, tree: dict, keys: int = 20_000) -> list:
    return [r["home"] for r in spark.range(keys).select(home(F.col("id"), tree).alias("home")).collect()]


def test_documents_descend_the_tree_as_defined(spark):
    tree = {"a": {"a": {3: 1.0, 4: 2.5}, "b": {5: 0.0, 6: 1.0}}, "b": {"a": {7: 4}}, "idle": {"a": {8: 0}}}
    assert [tuple(h) for h in homes(spark, tree, 2000)] == [plain_home(k, tree) for k in range(2000)]


def test_shards_fill_by_weight(spark):
    tree = even_tree(2, 2, 4)
    tree["region-1"]["rack-0"][9] = 5.0
    filled = Counter(h["shard"] for h in homes(spark, tree))
    assert set(filled) == set(range(16))
    for shard, count in filled.items():
        expected = 20_000 * (5 if shard == 9 else 1) / 20
        assert abs(count - expected) < 5 * math.sqrt(expected)


def test_only_subtrees_with_new_weights_exchange_documents(spark):
    tree = even_tree(3, 2, 3)
    before, grown = homes(spark, tree), homes(spark, with_new_region(tree))
    assert all(b == g or g["shard"] == 18 for b, g in zip(before, grown))
    assert sum(g["shard"] == 18 for g in grown) > 800
    heavier = even_tree(3, 2, 3)
    heavier["region-1"]["rack-0"][6] = 3.0
    moved = [(b, a) for b, a in zip(before, homes(spark, heavier)) if a != b]
    assert moved
    for old, new in moved:
        assert new["region"] == "region-1"
        if old["region"] == "region-1":
            assert new["rack"] == "rack-0"
            if old["rack"] == "rack-0":
                assert new["shard"] == 6


def test_slots_have_no_gaps_and_odd_rows_have_places(spark, tmp_path):
    rows = [(i % 50, "t" * (i % 7), i) for i in range(400)] + [(None, None, 1)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(5)
    tree = even_tree(1, 2, 2)
    placed = shard_documents(docs, docs.columns, tree, with_new_region(tree))
    found = placed.collect()
    assert Counter(tuple(r["doc"]) for r in found) == Counter(rows)
    assert len({(r["doc"]["doc_id"], r["shard"], r["grown_shard"]) for r in found}) == 51
    for shard in range(4):
        inside = sorted((r["slot"], r["doc"]["doc_id"] or -1) for r in found if r["shard"] == shard)
        assert [slot for slot, _ in inside] == list(range(len(inside)))
        assert [i for _, i in inside] == sorted(i for _, i in inside)
    assert shard_documents(docs.limit(0), ["text"], tree).count() == 0
    write_partitioned(placed, str(tmp_path / "shards"), ["shard"], ["slot"])
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=2")).count() == sum(r["shard"] == 2 for r in found)


def test_trees_without_weight_are_refused():
    for tree in ({}, {"a": {"a": {0: 0.0}}}, {"a": {"a": {0: 2.0, 1: -1.0}}}):
        with pytest.raises(ValueError, match="weights"):
            home(None, tree)
