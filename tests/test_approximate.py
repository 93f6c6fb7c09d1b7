"""Approximate jobs checked against exact brute-force answers and their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from regstream.functions import timefmt
from regstream.operators import sketches
from regstream.plans import activity


def test_heavy_hitters_bounds(spark, sf001):
    raw = activity.raw_events(spark, sf001).where(F.col("user_id").isNotNull())
    n = raw.count()
    exact = {r["user_id"]: r["c"] for r in raw.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    got = {r["user_id"]: r["events_approx"] for r in activity.heavy_hitter_users_approx(spark, sf001).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert exact[user] - 0.005 * n <= est <= exact[user]


def test_heavy_hitters_on_a_hot_key_spread_over_partitions(spark):
    # One item makes a third of the rows; the rest are spread thin.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("u")).repartition(16)
    got = {r["u"]: r["events_approx"] for r in sketches.heavy_hitters(rows, "u", 0.01, 0.005).collect()}
    assert set(got) == {7}
    assert 10_000 - 150 <= got[7] <= 10_000


def test_daily_active_users_approx_within_five_percent(spark, sf001):
    exact = {r["day"]: r["active_users"] for r in activity.daily_active_users(spark, sf001).collect()}
    for r in activity.daily_active_users_approx(spark, sf001).collect():
        assert abs(r["users_approx"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_sliding_windows_counts_exact_and_users_close(spark, sf001):
    raw = (activity.raw_events(spark, sf001)
           .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
           .withColumn("ts", timefmt.millis_to_ts(F.col("timestamp"))))
    exact = (raw.groupBy(F.window("ts", "1 hour", "15 minutes").alias("w"))
             .agg(F.count("*").alias("exact_events"), F.count_distinct("user_id").alias("users"))
             .select(F.col("w.start").alias("window_start"), "exact_events", "users"))
    got = activity.sliding_active_users_approx(spark, sf001)
    joined = got.join(exact, "window_start", "full_outer").collect()
    assert all(r["active_users_approx"] is not None and r["users"] is not None for r in joined)
    errors = [abs(r["active_users_approx"] - r["users"]) / r["users"] for r in joined]
    assert all(r["events"] == r["exact_events"] for r in joined)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percentiles_are_actual_delays_near_the_exact_rank(spark, sf001):
    table = activity.event_table(spark, sf001).where(F.col("timestamp").isNotNull())
    delays = table.select("event_type", timefmt.seconds_between(
        F.col("created_at"), timefmt.millis_to_ts(F.col("timestamp"))).alias("d")).toPandas()
    for r in activity.ingest_latency_percentiles(spark, sf001).collect():
        vals = sorted(delays[delays.event_type == r["event_type"]]["d"])
        n = len(vals)
        assert r["events"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks, f"{v} is not an observed delay"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_keep_large_ids_exact(spark):
    big = 2**62 + 1
    rows = spark.createDataFrame([(big,)] * 50 + [(None,)] * 10 + [(i,) for i in range(50)], "u long")
    got = {r["u"]: r["events_approx"] for r in sketches.heavy_hitters(rows, "u", 0.1, 0.05).collect()}
    assert got == {big: 50}
