"""Where users run into errors, and how often they leave right after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.operators import events as ev
from regstream.plans.activity import event_table
from regstream.session import shared_root, use_utc


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, users and exits per page and error code.

    An error belongs to the page that its session was last seen on.  That page is looked
    for among the events of the same (user, slot) first; only each slot's last page is
    then carried on through the session, so no task sorts all events of a heavy user.
    """
    use_utc(spark)
    shared_root(spark)
    timed = (ev.timed_user_events(event_table(spark, data_dir, "page", "code"))
             .select("event_id", "user_id", "event_type", "ts", "page", "code")
             .withColumn("slot", ev.slot_of(F.col("ts"))).checkpoint())
    in_slot = Window.partitionBy("user_id", "slot").orderBy("ts", "event_id")
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, 0)
    errors = timed.select("user_id", "slot", "event_type", "code", F.last("page", ignorenulls=True).over(so_far).alias("seen"),
                          F.lead(F.lit(True)).over(in_slot).isNull().alias("ends_slot")).where("event_type = 'error'")
    pages = timed.where("page IS NOT NULL").groupBy("user_id", "slot").agg(
        F.max_by("page", F.struct("ts", "event_id")).alias("page"))
    in_session = Window.partitionBy("user_id", "session").orderBy("slot")
    earlier = in_session.rowsBetween(Window.unboundedPreceding, -1)
    slots = (ev.session_slots(timed).select("user_id", "slot", "session").join(pages, ["user_id", "slot"], "left")
             .select("user_id", "slot", F.last("page", ignorenulls=True).over(earlier).alias("before"),
                     F.lead(F.lit(True)).over(in_session).isNull().alias("ends_session")))
    return (errors.join(slots, ["user_id", "slot"])
            .groupBy(F.coalesce("seen", "before").alias("page"), "code", "user_id")
            .agg(F.count("*").alias("errors"), F.count_if(F.col("ends_slot") & F.col("ends_session")).alias("exits"))
            .groupBy("page", "code")
            .agg(F.sum("errors").alias("errors"), F.count("*").alias("users"), F.sum("exits").alias("exits")))
