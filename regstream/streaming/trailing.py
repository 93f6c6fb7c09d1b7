"""Active users over trailing days, from a stored daily roll-up with mergeable user sketches.

The roll-up holds one small row per day and event type.  Figures for any number of days
come from merging these rows, so a trend over years never reads the events again.  A
sketch can't forget a user, so a day that a new delivery changes is counted anew from that
day's events; all other days stay as they are.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.operators.events import latest_delivery, shape_events
from regstream.session import run_folder, use_utc
from regstream.streaming.enriched import DayTable
from regstream.streaming.events import event_stream
from regstream.streaming.runner import run

#: Sketches have 2**14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def roll_up(events: DataFrame) -> DataFrame:
    """Events and a sketch of their users per day and event type."""
    return events.groupBy("event_day", "event_type").agg(
        F.count("*").alias("events"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def refresh(events: DayTable, rolled: DayTable) -> None:
    """Count the days anew whose events have changed since they were rolled up.

    A version of the roll-up is named after the newest events that it has seen, so a
    refresh that failed is made up for by the next one.
    """
    seen, there = rolled.versions(), events.versions()
    stale = [day for day, batch in there.items() if day != "none" and batch > seen.get(day, "")]
    if stale:
        name = f"{max(there.values())}-{time.time_ns():020d}"
        rolled.replace(stale, roll_up(events.read(stale)), name, sort_by=["event_type"])


def trailing_users(rolled: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day and event type, and per day for all types (null): events and users of the last days.

    ``users_<n>d`` estimates the distinct users of the ``n`` days that end with the row's day.
    """
    rows = rolled.select("event_day", F.lit(False).alias("all_types"), "event_type", "events", "users")
    total = (rolled.groupBy("event_day").agg(F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"))
             .select("event_day", F.lit(True).alias("all_types"), F.lit(None).cast("string").alias("event_type"),
                     "events", "users"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ahead")
    counted = (rows.unionByName(total).select("*", ahead)
               .groupBy(F.date_add("event_day", F.col("ahead")).alias("day"), "all_types", "event_type")
               .agg(F.sum(F.when(F.col("ahead") == 0, F.col("events"))).alias("events"),
                    *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("users"))))
                      .alias(f"users_{n}d") for n in spans]))
    return counted.where("events IS NOT NULL").drop("all_types")


def active_users_trailing(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: str) -> DataFrame:
    """Daily, weekly and monthly active users per day and event type.

    Each run takes in the deliveries that have come since the last one, corrects the days
    that they touch, and reads the figures from the roll-up.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "active-users")
    events, rolled = DayTable(spark, f"{out_dir}/events", latest_delivery), DayTable(spark, f"{out_dir}/rolled")

    def write(batch: DataFrame, batch_id: int) -> None:
        events.upsert(shape_events(batch).drop("event_data"), batch_id)
        refresh(events, rolled)

    run(event_stream(spark, data_dir, **options).writeStream
        .option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(write))
    rows = rolled.read()
    if rows is None:
        rows = roll_up(spark.createDataFrame([], "event_day date, event_type string, user_id long"))
    return trailing_users(rows)
