"""Identity linking against a brute-force union-find; publishing and surrogate ids."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from regstream.functions import text
from regstream.operators.identity import connected_components, linked_labels
from regstream.plans import messages, quality
from regstream.schemas import RECORD_FIELDS


def brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        parent.setdefault(node, node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_link_identities_matches_union_find(spark, sf001):
    recs = messages.parsed_messages(spark, sf001).where(F.col("id").isNotNull()).select(
        "id", text.email_key(F.col("email")).alias("e"), text.phone_key(F.col("phone")).alias("p"))
    pairs = []
    for r in recs.collect():
        pairs.append((r["id"], None))
        if r["e"] is not None:
            pairs.append((r["id"], "e:" + r["e"]))
        if r["p"] is not None:
            pairs.append((r["id"], "p:" + r["p"]))
    expected = brute_force_groups(pairs)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in messages.link_identities(spark, sf001).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    # A chain a0-a1-...-a9 linked through consecutive shared keys, plus an isolated node.
    pairs = [(f"a{i}", f"k{i}") for i in range(10)] + [(f"a{i + 1}", f"k{i}") for i in range(9)]
    pairs.append(("z", None))
    df = spark.createDataFrame(pairs, "id string, key string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in connected_components(df).collect()}
    assert got["a9"] == ("a0", 10) and got["z"] == ("z", 1)


def test_only_nodes_with_a_shared_key_are_followed(spark):
    pairs = [("a", "k"), ("b", "k"), ("b", "own"), ("c", "single"), ("c", "single"), ("d", None)]
    df = spark.createDataFrame(pairs, "n string, k string")
    assert sorted(map(tuple, linked_labels(df, 10).collect())) == [("a", "a"), ("b", "a")]


def test_surrogate_ids_are_uuid_shaped_unique_and_stable(spark, sf001):
    a = messages.assign_surrogate_ids(spark, sf001)
    b = messages.assign_surrogate_ids(spark, sf001)
    rows = a.collect()
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r["row_id"]) for r in rows)
    assert len({r["row_id"] for r in rows}) == len(rows)
    assert a.exceptAll(b).count() == 0


def test_quarantine_splits_input_exactly(spark, sf001):
    from regstream.session import run_folder

    out = run_folder(spark, "strict")
    verdicts = quality.quarantine_invalid_registrations(spark, sf001, out_dir=out)
    n = messages.topic_messages(spark, sf001).count()
    accepted = spark.read.parquet(f"{out}/stored").count()
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert verdicts.count() == n == accepted + rejected
    assert verdicts.where("accepted").count() == accepted
    assert RECORD_FIELDS[0] == "id"
