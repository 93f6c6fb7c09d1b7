"""Placing documents in shards through a hierarchical weighted hash tree.

Regions hold racks and racks hold shards.  A document descends the tree: at each
level every child draws a number from a hash of the document's key and the child's
own path, exponentially distributed with the child's weight as its rate, and the
smallest draw wins.  A child so receives documents in proportion to its weight, and
its draws depend on nothing but its own weight.  Where the weight of a subtree
changes, documents move into or out of that subtree only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import carried
from regstream.operators.ordering import positions

#: Region -> rack -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights: so many regions, racks in each and shards in each rack."""
    return {f"region-{r}": {f"rack-{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                            for k in range(racks)} for r in range(regions)}


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    Only this region's weight is new, so the shard takes documents from all others
    and none moves between these.
    """
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return {**tree, f"region-of-{number}": {"rack-0": {number: weight}}}


def draw(key: Column, children: Column) -> Column:
    """The child with the smallest draw for ``key``."""
    def drawn(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.ln(even) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, drawn))["child"]


def home(key: Column, tree: Tree) -> Column:
    """Struct (region, rack, shard) that ``key`` belongs to.  Shards of weight 0 get nothing."""
    weights = [w for racks in tree.values() for shards in racks.values() for w in shards.values()]
    if min(weights, default=0) < 0 or not sum(weights):
        raise ValueError("weights must not be negative, and one must be above zero")

    def node(path: str, weight: float, below: Column) -> Column:
        return F.struct(F.lit(path).alias("path"), F.lit(float(weight)).alias("weight"), below.alias("below"))

    regions = []
    for region, racks in tree.items():
        inside = []
        for rack, shards in racks.items():
            leaves = [node(f"{region}/{rack}/{shard}", weight,
                           F.struct(F.lit(region).alias("region"), F.lit(rack).alias("rack"),
                                    F.lit(shard).cast("int").alias("shard")))
                      for shard, weight in shards.items() if weight]
            if leaves:
                inside.append(node(f"{region}/{rack}", sum(shards.values()), F.array(*leaves)))
        if inside:
            regions.append(node(region, sum(sum(s.values()) for s in racks.values()), F.array(*inside)))
    return draw(key, draw(key, draw(key, F.array(*regions))["below"])["below"])["below"]


def shard_documents(docs: DataFrame, carry: list[str], tree: Tree, grown: Tree | None = None,
                    id_col: str = "doc_id") -> DataFrame:
    """Give every document its shard and its slot there.

    Returns one row per input row: ``doc`` (a struct of the ``carry`` columns),
    ``region``, ``rack``, ``shard``, ``slot`` (0, 1, ... within the shard, by id) and
    ``grown_shard``, the shard under the tree ``grown``, null without one.

    The id and the tree alone decide.  Rows that repeat an id share a shard, as do all
    rows without an id, which come first there; rows of equal id take their slots in any
    order.  Texts are neither read nor moved unless they are carried, so their length does
    not matter.  An empty table gives no rows.  ``write_partitioned(rows, path, ["shard"],
    ["slot"])`` turns the result into shard files.
    """
    id_ = docs[id_col]
    later = home(id_, grown)["shard"] if grown else F.lit(None).cast("int")
    placed = docs.select(carried(docs, carry), id_.alias("id"), home(id_, tree).alias("home"), later.alias("grown_shard"))
    return (positions(placed.select("doc", "id", "home.*", "grown_shard"), ["id"], ["shard"], name="slot", start=0)
            .select("doc", "region", "rack", "shard", "slot", "grown_shard"))
