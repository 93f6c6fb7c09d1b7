"""The enriched event table: activity events with their account, kept up to date by a stream.

The table is partitioned by event day.  Each micro-batch writes the days that it touches
anew and leaves all others alone: a day's rows are those of the last batch that wrote it.
Which days these are is noted once the rows are complete, so readers never see half a
batch, and a batch that is repeated after a stop ends in the same table.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions import text
from regstream.operators.events import latest_events, shape_events
from regstream.operators.storage import write_partitioned
from regstream.plans.accounts import nationality_lookup
from regstream.session import path_exists, run_folder, use_utc
from regstream.sources.tables import read_table
from regstream.streaming.events import event_stream
from regstream.streaming.runner import run


def account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: when it was created, its country and region."""
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", F.col("created_at").alias("account_created_at"), text.norm_code(F.col("nationality")).alias("nat"))
    return accounts.join(nationality_lookup(spark, data_dir), "nat", "left").drop("nat")


def most_active_users(events: DataFrame, n: int = 1000) -> list[int]:
    """The ``n`` users with the most events: any other user has less than one in ``n`` of them."""
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    return [r["user_id"] for r in counts.orderBy(F.desc("count"), "user_id").limit(n).collect()]


def shares(heavy: list[int] | None, spread: int) -> Column:
    """Into how many shares a user's events are dealt: ``spread`` for ``heavy`` users (all, if not given), else one."""
    return F.lit(spread) if heavy is None else F.when(F.col("user_id").isin(heavy), spread).otherwise(1)


def account_shares(accounts: DataFrame, heavy: list[int] | None, spread: int) -> DataFrame:
    """Each account once for every share of its user's events."""
    return accounts.select("*", F.explode(F.sequence(F.lit(0), shares(heavy, spread) - 1)).alias("_share"))


def enrich(events: DataFrame, accounts: DataFrame, spread: int = 32, heavy: list[int] | None = None) -> DataFrame:
    """Add ``known_account`` and the account's attributes; events without an account stay.

    Heavy users' events are dealt over ``spread`` keys, and only their accounts are repeated
    as often: a heavy user, or all events without one, fill no single task.
    """
    dealt_over = F.when(F.col("user_id").isNull(), spread).otherwise(shares(heavy, spread))
    dealt = events.withColumn("_share", F.pmod(F.hash("event_id"), dealt_over))
    known = account_shares(accounts, heavy, spread).withColumn("known_account", F.lit(True))
    return (dealt.join(known, ["user_id", "_share"], "left")
            .select(*events.columns, F.coalesce("known_account", F.lit(False)).alias("known_account"),
                    "account_created_at", "country", "region"))


class DayTable:
    """A table whose days are replaced one by one, in a new folder for each batch.

    ``winner`` reduces the deliveries of an event to the one that counts.
    """

    def __init__(self, spark: SparkSession, path: str, winner: Callable[[DataFrame], DataFrame] = latest_events):
        self.spark, self.path, self.winner = spark, path, winner

    @staticmethod
    def day_name(day: Column) -> Column:
        return F.coalesce(day.cast("string"), F.lit("none"))

    def versions(self) -> dict[str, str]:
        """Each day with the batch that holds its current rows."""
        if not path_exists(self.spark, f"{self.path}/days"):
            return {}
        days = self.spark.read.parquet(f"{self.path}/days").groupBy("day").agg(F.max("batch").alias("batch"))
        return {r["day"]: r["batch"] for r in days.collect()}

    def read(self, days: list[str] | None = None) -> DataFrame | None:
        """The current rows of the given or all days; null before the first batch."""
        versions = self.versions()
        if not versions:
            return None
        current = [f"{batch}/{day}" for day, batch in versions.items() if days is None or day in days]
        rows = self.spark.read.parquet(f"{self.path}/rows")
        # Only partition columns decide, so files of other versions are not opened.
        return rows.where(F.concat_ws("/", "batch", self.day_name(F.col("event_day"))).isin(current)).drop("batch")

    def replace(self, days: list[str], rows: DataFrame, batch: str, sort_by: list[str]) -> None:
        """Make ``rows`` the whole content of the given days."""
        write_partitioned(rows, f"{self.path}/rows/batch={batch}", ["event_day"], sort_by=sort_by)
        self.spark.createDataFrame([(d, batch) for d in days], "day string, batch string") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/days")

    def upsert(self, deliveries: DataFrame, batch_id: int, complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge deliveries into the table, the latest of each event winning, and replace the touched days.

        ``complete`` adds the columns that the table holds besides those of the deliveries.
        """
        current, batch = self.read(), f"b{batch_id:012d}-{time.time_ns():020d}"
        day = self.day_name(F.col("event_day")).alias("day")
        # Days of replaced deliveries count as touched too: so only event times are read, and nothing is shuffled.
        touched = deliveries.select(day)
        if current is not None:
            # An event may move to another day: only ids and days are read to find where it was.
            ids = deliveries.select("event_id").distinct()
            touched = touched.unionAll(current.join(ids, "event_id", "left_semi").select(day))
        # One row per day reaches the driver.
        days = [r["day"] for r in touched.distinct().collect()]
        if not days:
            return
        rows = self.winner(deliveries)
        if complete is not None:
            rows = complete(rows)
        if current is not None:
            there = current.where(self.day_name(F.col("event_day")).isin(days)).select(*rows.columns)
            rows = self.winner(there.unionByName(rows))
        self.replace(days, rows, batch, sort_by=["event_id"])


def enrich_events_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: str) -> DataFrame:
    """Keep the table of events with their account and country up to date, batch by batch."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "enriched-events")
    table, accounts = DayTable(spark, f"{out_dir}/events"), account_attributes(spark, data_dir)
    raw = event_stream(spark, data_dir, **options)

    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries = shape_events(batch)
        heavy = most_active_users(deliveries)
        table.upsert(deliveries, batch_id, lambda events: enrich(events, accounts, heavy=heavy))

    run(raw.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(write))
    columns = enrich(shape_events(read_table(spark, data_dir, "user_events")), accounts)
    rows = table.read()
    return columns.limit(0) if rows is None else rows.select(*columns.columns)
