"""Changes of the event table as a stream: what each new delivery adds and what it withdraws.

An event may be delivered again with another user, type or time, and the latest delivery
counts.  Figures that a stream keeps up to date must then give back what the earlier
delivery added.  Each micro-batch is merged with the deliveries that count so far, and
every difference becomes two changes: the old content with ``change`` -1 and the new with
+1.  Sums over the changes are always those of the event table.

A merge is one aggregate by event id inside Spark's engine.  It reads narrow rows of the
events first delivered within the delay, so neither state nor work grows with the history.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.operators.events import session_slots, sessionize, shape_events, slot_of
from regstream.session import folder_names, path_exists

#: The latest delivery counts; copies equal in all of these differ in their payload at most.
VERSION = ["created_at", "timestamp", "user_id", "event_type"]

#: Called with the changes of a batch, its id and the newest delivery time in epoch microseconds.
Consumer = Callable[[DataFrame, int, int], None]


class Versions:
    """A small table that every micro-batch writes anew, in a folder per batch and run.

    A batch that is repeated after a stop starts again from the version before it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base, self.run = spark, base, f"{time.time_ns():020d}"

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest complete version of an earlier batch."""
        names = [n for n in folder_names(self.spark, self.base) if int(n.split("-")[0]) < batch_id]
        complete = (n for n in sorted(names, reverse=True) if path_exists(self.spark, f"{self.base}/{n}/_SUCCESS"))
        newest = next(complete, None)
        return self.spark.read.parquet(f"{self.base}/{newest}") if newest else None

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store ``rows`` as the version of this batch and read them back."""
        path = f"{self.base}/{batch_id:012d}-{self.run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def change_writer(spark: SparkSession, folder: str, delay: str, consume: Consumer):
    """foreachBatch function that turns raw event deliveries into changes and hands them on.

    A delivery replaces an earlier one of its event up to ``delay`` after the first; one
    that comes later counts as a new event.  The clock follows the delivery times, so an
    event dated in the future makes no other one late.
    """
    counting = Versions(spark, f"{folder}/counting")
    kept_us = pd.Timedelta(delay).value // 1000

    def clock(rows: DataFrame) -> int:
        return rows.agg(F.max(F.unix_micros("new.created_at"))).first()[0] or 0

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shape_events(batch).select("event_id", F.struct(*VERSION).alias("version"),
                                          F.lit(None).cast("timestamp").alias("first"))
        earlier = counting.before(batch_id)
        if earlier is not None:
            current = earlier.where(F.unix_micros("first") >= clock(earlier) - kept_us)
            rows = rows.unionByName(current.select("event_id", F.col("new").alias("version"), "first"))
        known = F.when(F.col("first").isNotNull(), F.col("version"))
        merged = counting.write(rows.groupBy("event_id").agg(
            F.max(known).alias("old"), F.max("version").alias("new"),
            F.coalesce(F.min("first"), F.min("version.created_at")).alias("first")), batch_id)
        sides = F.array(F.struct(F.col("new").alias("event"), F.lit(1).alias("change")),
                        F.struct(F.col("old").alias("event"), F.lit(-1).alias("change")))
        changes = merged.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline(sides))
        consume(changes.where("event IS NOT NULL").select("event.*", "change"), batch_id, clock(merged))

    return write


def keep_sessions(spark: SparkSession, folder: str, delay: str, gap_seconds: int,
                  close: Callable[[DataFrame, int], None]) -> Consumer:
    """Keep the event times of open sessions, and hand over sessions once nothing can change them.

    A session is closed when it ended twice the delay ago: an event may come that late, and
    be replaced that much later.
    """
    times = Versions(spark, f"{folder}/times")
    final_us = 2 * pd.Timedelta(delay).value // 1000 + gap_seconds * 1_000_000

    def consume(changes: DataFrame, batch_id: int, clock_us: int) -> None:
        rows = changes.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", "timestamp", "change")
        earlier = times.before(batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier.where("NOT closed").select("user_id", "timestamp", F.col("n").alias("change")))
        net = (rows.groupBy("user_id", "timestamp").agg(F.sum("change").alias("n")).where("n > 0")
               .withColumn("ts", F.timestamp_millis("timestamp")))
        slots = session_slots(net, gap_seconds)
        ended = slots.groupBy("user_id", "session").agg(F.max("last_us").alias("end_us"))
        done = slots.join(ended.where(F.col("end_us") < clock_us - final_us), ["user_id", "session"]) \
                    .select("user_id", "slot", F.lit(True).alias("done"))
        marked = net.withColumn("slot", slot_of(F.col("ts"), gap_seconds)).join(done, ["user_id", "slot"], "left") \
                    .select("user_id", "timestamp", "n", F.coalesce("done", F.lit(False)).alias("closed"))
        close(sessions_of(times.write(marked, batch_id).where("closed"), gap_seconds), batch_id)

    return consume


def open_sessions(spark: SparkSession, folder: str, gap_seconds: int) -> DataFrame | None:
    """Sessions that were still open after the last batch."""
    last = Versions(spark, f"{folder}/times").before(10 ** 12)
    return None if last is None else sessions_of(last.where("NOT closed"), gap_seconds)


def sessions_of(times: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions from (user_id, timestamp, n) rows, n being the events at that time."""
    each = times.select("user_id", "timestamp", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return sessionize(each, gap_seconds)
