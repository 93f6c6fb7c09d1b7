"""Approximate aggregates with bounded error that stay cheap on very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_SUMMARY = StructType([StructField("item", LongType()), StructField("cnt", LongType())])


def _misra_gries_partition(k: int):
    """Per-partition summary: exact counts reduced to at most k counters.

    Reducing exact counts by the (k+1)-th largest count is the Misra-Gries
    reduction; it undercounts each item by at most n_partition / (k + 1).  A
    row with a null item carries the partition's item total (input has no nulls).
    """
    import pandas as pd

    def summarize(batches):
        counts = None
        total = 0
        for pdf in batches:
            items = pdf["item"]
            total += len(items)
            vc = items.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            yield pd.DataFrame({"item": pd.Series([None], dtype="Int64"),
                                "cnt": pd.Series([total], dtype="int64")})
            return
        counts = counts.astype("int64")
        if len(counts) > k:
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype("int64"), "cnt": counts.values})
        tail = pd.DataFrame({"item": pd.Series([None], dtype="Int64"),
                             "cnt": pd.Series([total], dtype="int64")})
        yield pd.concat([out.astype({"item": "Int64"}), tail], ignore_index=True)

    return summarize


def heavy_hitters(items: DataFrame, item: str, share: float, error: float) -> DataFrame:
    """Items whose count is at least ``share`` of all non-null items, approximately.

    A Misra-Gries summary of k = ceil(1/error) - 1 counters is built per input
    partition (Arrow batches, no per-row Python) and the summaries are summed
    per item.  Each partition undercounts an item by at most n_p / (k + 1), so
    the sums undercount by at most ``error`` times the item total and never
    overcount: every item at or above ``share`` is returned and none below
    ``share - error``.  Only k rows per partition are shuffled, however skewed
    the items are.
    """
    import math

    k = max(1, math.ceil(1.0 / error) - 1)
    # Nulls are left out before the summary so ids arrive as exact 64-bit integers.
    summaries = (items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"))
                 .mapInPandas(_misra_gries_partition(k), schema=_SUMMARY))
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("cnt"))
    total = merged.where(F.col("item").isNull()).select(F.sum("cnt")).scalar()
    return (merged.where(F.col("item").isNotNull()
                         & (F.col("cnt") >= F.lit(share - error) * total))
            .select(F.col("item").alias(item), F.col("cnt").cast("bigint").alias("events_approx")))


def sliding_distinct(events: DataFrame, ts: str, who: str, size_minutes: int,
                     slide_minutes: int, lg_k: int = 14) -> DataFrame:
    """Exact event counts and approximate distinct ``who`` per sliding window.

    Events are reduced once per slide-sized slice into an HLL sketch; each
    window then unions the size/slide sketches it covers.  Raw rows are never
    copied per window, only the small per-slice sketches are.  With lg_k = 14
    the relative standard error is about 0.8%.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    per = size_minutes // slide_minutes
    slide_s = slide_minutes * 60
    slices = (events.withColumn("_slice", F.floor(F.unix_seconds(F.col(ts)) / slide_s).cast("long"))
              .groupBy("_slice")
              .agg(F.count("*").alias("n"), F.hll_sketch_agg(F.col(who), lg_k).alias("sk")))
    windows = (slices.withColumn("_w", F.explode(F.sequence(F.col("_slice") - (per - 1), F.col("_slice"))))
               .groupBy("_w")
               .agg(F.sum("n").alias("events"), F.hll_union_agg("sk").alias("sk")))
    return windows.select(
        F.timestamp_seconds(F.col("_w") * slide_s).alias("window_start"),
        F.timestamp_seconds(F.col("_w") * slide_s + size_minutes * 60).alias("window_end"),
        F.col("events").cast("bigint").alias("events"),
        F.hll_sketch_estimate("sk").alias("active_users_approx"))
