"""Distributed positions equal a window row_number, including a group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from regstream.operators.ordering import positions


def test_positions_match_row_number(spark):
    # Group 0 holds two thirds of the rows; order values repeat across groups.
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.lit(0)).alias("g"),
        ((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    got = positions(df, ["v"], ["g"])
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert got.count() == 5000
    assert got.select("g", "v", "position").exceptAll(expected.select("g", "v", "position")).count() == 0


def test_positions_without_groups_start_at_zero(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("v")).repartition(7)
    got = {r["v"]: r["p"] for r in positions(df, ["v"], name="p", start=0).collect()}
    assert got == {v: v for v in range(100)}
