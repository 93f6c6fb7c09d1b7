"""Positions of rows in a sort order, computed without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstream.session import shared_root


def positions(df: DataFrame, order: list[str], partition_by: list[str] | None = None,
              name: str = "position", start: int = 1) -> DataFrame:
    """Number rows from ``start`` in ``order`` within each ``partition_by`` group.

    A window ``row_number()`` would move a whole group (a day of the table, a
    topic partition) into one task.  Here rows are range-partitioned on the
    group and order columns and sorted within tasks; each task's row count per
    group is aggregated into a table of at most tasks x groups rows, whose
    running sums give every task its starting position.  The ranged rows are
    checkpointed so both uses see the same split.  Ties in ``order`` are
    numbered in an arbitrary but fixed order.
    """
    shared_root(df.sparkSession)
    groups = list(partition_by or [])
    ranged = (df.repartitionByRange(*[F.col(c) for c in groups + order])
              .sortWithinPartitions(*groups, *order)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    runs = ranged.groupBy("_task", *groups).agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_task") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # At most one row per (task, group): its size is bounded by the task count.
    offsets = F.broadcast(runs.select("_task", *groups, "_base", "_first"))
    return (ranged.join(offsets, ["_task", *groups])
            .withColumn(name, (F.col("_base") + F.col("_pos") - F.col("_first") + start).cast("bigint"))
            .drop("_task", "_pos", "_first", "_base"))
