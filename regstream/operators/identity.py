"""Linking registration records that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.session import run_folder


def connected_components(edges: DataFrame, node: str = "id", key: str = "key",
                         max_rounds: int = 100) -> DataFrame:
    """Components of the graph where nodes sharing a key are linked, transitively.

    ``edges`` holds (node, key) pairs; nodes without keys must appear with a null
    key.  Returns one row per node with ``group_id``, the smallest node in its
    component, and ``group_size``.
    """
    pairs = _stored_pairs(edges, node, key)
    labels = linked_labels(pairs, max_rounds)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (pairs.select("n").distinct().join(labels.join(sizes, "label"), "n", "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("group_id"),
                    F.coalesce("size", F.lit(1)).alias("group_size")))


def component_labels(edges: DataFrame, node: str = "id", key: str = "key", max_rounds: int = 100) -> DataFrame:
    """``connected_components`` without the sizes, which cost a join by group."""
    pairs = _stored_pairs(edges, node, key)
    return (pairs.select("n").distinct().join(linked_labels(pairs, max_rounds), "n", "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("group_id")))


def _stored_pairs(edges: DataFrame, node: str, key: str) -> DataFrame:
    """The edge list written once, so that whatever produced it isn't repeated."""
    pairs = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where("n IS NOT NULL")
    path = run_folder(edges.sparkSession, "links")
    pairs.write.parquet(path)
    return edges.sparkSession.read.schema(pairs.schema).parquet(path)


def linked_labels(pairs: DataFrame, max_rounds: int) -> DataFrame:
    """(n, label) rows of the nodes that share a key with another, the label being their component's smallest node.

    Most keys belong to one node and link nothing, so they are dropped first.  Every
    other key is replaced by its smallest node, its head.  Only nodes with several heads
    connect groups, so only their heads go through the rounds of ``_propagated``.
    Pairs of nodes are never materialised, so a key shared by a third of all nodes
    costs one aggregate row per task, not a quadratic blow-up.
    """
    heads = pairs.where("k IS NOT NULL").groupBy("k").agg(F.min("n").alias("head"), F.max("n").alias("last")) \
                 .where("head < last").select("k", "head")
    links = pairs.join(heads, "k").select("n", "head").distinct().checkpoint()
    first = links.groupBy("n").agg(F.min("head").alias("label"), F.max("head").alias("last"))
    # A node's first head is among its heads, so it gets a row under itself too.
    between = links.join(first.where("label < last"), "n").select(F.col("head").alias("n"), F.col("label").alias("k")) \
                   .distinct().checkpoint()
    if between.isEmpty():
        return first.select("n", "label")
    top = _propagated(between, max_rounds).select(F.col("n").alias("label"), F.col("label").alias("top"))
    return first.join(top, "label", "left").select("n", F.coalesce("top", "label").alias("label"))


def _propagated(links: DataFrame, max_rounds: int) -> DataFrame:
    """Smallest node of each component by min-label propagation node -> key -> node.

    Pointer jumping (a node takes its label's label) halves the length of label chains
    every round.  Each round's labels are checkpointed (to the session's checkpoint
    folder) with a changed flag; rounds stop when no label changes.
    """
    nodes = links.select("n").distinct()
    labels = _hop(nodes.withColumn("label", F.col("n")), links).checkpoint()
    for _ in range(max_rounds):
        hopped = _hop(labels.select("n", "label"), links)
        jumped = (hopped.join(hopped.select(F.col("n").alias("label"), F.col("label").alias("_up")),
                              "label", "left")
                  .select("n", F.least("label", F.coalesce("_up", "label")).alias("label")))
        updated = (jumped.join(labels.select("n", F.col("label").alias("_old")), "n")
                   .select("n", "label", (F.col("label") != F.col("_old")).alias("changed"))
                   .checkpoint())
        labels = updated
        if updated.where("changed").limit(1).count() == 0:
            return labels.select("n", "label")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def _hop(labels: DataFrame, links: DataFrame) -> DataFrame:
    """One propagation step: each node takes the smallest label among nodes sharing a key."""
    key_label = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
    node_label = links.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("nl"))
    return (labels.join(node_label, "n", "left")
            .select("n", F.least("label", F.coalesce("nl", "label")).alias("label")))
