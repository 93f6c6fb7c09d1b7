"""Mixing sources to target weights by apportioning equal-sized blocks of words.

Blocks go to the sources by the Sainte-Lague method: the next block always goes
to the source with the highest quotient target / (2 * blocks so far + 1).  The
same rule splits a source's blocks over its shards, which gives every shard an
integer quota.  Inside a shard the documents form one stream of words in a seeded
order; the mix takes a run of blocks from a seeded start, going round when the
quota exceeds the shard, so documents stay whole but for those at the run's ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstream.llm.common import carried, stored

WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per party by highest quotients votes / (2k + 1), at most ``most`` each.

    The quotient that the last seat needs is found by bisection, so the work does
    not grow with the number of seats; ties go to the earlier party.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)

    def won(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), most).astype(np.int64)

    if not len(votes) or votes.max() <= 0 or seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = votes.max() / (2 * seats + 2 * len(votes) + 1) / 4, 2 * votes.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if won(middle).sum() > seats else (low, middle)
    given = won(high)
    for _ in range(int(seats - given.sum())):
        quotients = np.where(given < most, votes / (2 * given + 1), -1)
        if quotients.max() <= 0:
            break
        given[quotients.argmax()] += 1
    return given


def share_out(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Targets that share all words by weight, none above ``max_repeats`` times its source.

    What a full source cannot take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        full = open_ & (targets > max_repeats * sizes)
        if not full.any():
            break
        targets[full] = max_repeats * sizes[full]
        open_ &= ~full
    return targets


def cycled_weights(weights: list[float]) -> Callable[[list], list[float]]:
    """Weights that repeat over the sources in code-point order, the null source last."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def mix_sources(docs: DataFrame, weigh: Callable[[list], list[float]], source_col: str = "source",
                text_col: str = "text", order_cols: tuple[str, ...] = ("doc_id",),
                carry: list[str] | None = None, max_repeats: int = 3, block_words: int = 256,
                shard_words: int = 500_000, seed: int = 0) -> DataFrame:
    """How often, and which words of, each document the mix takes.

    ``weigh`` gets the source names (sorted, null last) and returns their weights.
    Returns one row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default ``order_cols``), ``size`` in words, ``source_size``, ``target`` (of its
    source), ``taken`` (words taken, repeats counted), ``copies`` (times it is taken
    whole) and ``runs`` (start and end, in words, of the parts taken beside that).

    Blocks hold ``block_words`` words, or fewer where that would move the smallest
    target by over a percent.  One row per source reaches the driver: sources are
    what weights are set for by hand.  A source of any size is cut into shards of
    about ``shard_words``, so none is sorted in one task.  The same input, seed and
    parameters always give the same mix.  Null and empty texts have size 0 and are
    never taken; a null source is a source of its own; an empty table gives no rows.
    """
    rows = stored(docs.select(
        carried(docs, carry or [*order_cols]), docs[source_col].alias("source"),
        F.xxhash64(F.lit(seed), *[docs[c] for c in order_cols]).alias("draw"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")

    totals = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = np.array([totals[s] for s in names], float)
    targets = share_out(sizes, np.array(weigh(names), float), max_repeats)
    smallest = min((t for t in targets if t > 0), default=1)
    block = int(max(1, min(block_words, smallest // 100)))
    quotas = apportion(targets, round(targets.sum() / block), max_repeats * sizes // block)
    plan = docs.sparkSession.createDataFrame(
        [(s, int(n), float(t), int(q), max(1, round(n / shard_words)))
         for s, n, t, q in zip(names, sizes, targets, quotas)],
        f"source {rows.schema['source'].dataType.simpleString()}, source_size long, target double, "
        "source_quota long, shards long")

    dealt = (rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"]))
             .drop(plan["source"]).withColumn("shard", F.pmod(F.xxhash64("draw"), "shards")))
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                 F.first("source_quota").alias("source_quota"))

    def split(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        size = shards["shard_size"].to_numpy()
        shards["quota"] = apportion(size, int(shards["source_quota"].iloc[0]), max_repeats * size // block)
        return shards[["source", "shard", "shard_size", "quota"]]

    quotas = cells.groupBy("source").applyInPandas(
        split, f"source {rows.schema['source'].dataType.simpleString()}, shard long, "
               "shard_size long, quota long").alias("q")

    stream = Window.partitionBy("source", "shard").orderBy("draw", "size", "doc")
    size = F.greatest("shard_size", F.lit(1))
    placed = (dealt.alias("d")
              .join(quotas, F.expr("d.source <=> q.source AND d.shard = q.shard"))
              .select("d.*", "q.shard_size", (F.col("quota") * block).alias("wanted"))
              .withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begin", F.col("end") - F.col("size"))
              .withColumn("copies", F.floor(F.col("wanted") / size))
              .withColumn("rest", F.col("wanted") % size)
              .withColumn("first", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), size)
                          .cast("long"))
              .withColumn("first", F.col("first") - F.col("first") % block))

    def overlap(low, high):
        """The part of [begin, end) within [low, high), counted from the document's start."""
        return F.struct((F.greatest("begin", low) - F.col("begin")).cast("long").alias("start"),
                        (F.least("end", high) - F.col("begin")).cast("long").alias("end"))

    last = F.col("first") + F.col("rest")
    runs = F.filter(F.array(overlap(F.lit(0), last - F.col("shard_size")),
                            overlap(F.col("first"), last)), lambda r: r["end"] > r["start"])
    partly = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return (placed.withColumn("runs", runs)
            .select("doc", "size", "source_size", "target",
                    (F.col("copies") * F.col("size") + partly).alias("taken"),
                    F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies"), "runs"))


def taken_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each time the mix takes a document or a part of it: ``doc`` and ``taken_text``.

    ``mixed`` is what ``mix_sources`` returned with the text among the carried columns.
    White space before a word goes with it.
    """
    whole = F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    text, run = F.col("doc")[text_col], F.col("run")
    each_word = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.array_join(F.slice(each_word, (run["start"] + 1).cast("int"), (run["end"] - run["start"]).cast("int")), "")
    times = F.concat(F.array_repeat(whole, F.col("copies").cast("int")), F.col("runs"))
    return (mixed.select("doc", "size", F.explode(times).alias("run"))
            .select("doc", F.when((run["end"] - run["start"]) == F.col("size"), text).otherwise(part).alias("taken_text")))
