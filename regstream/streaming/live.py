"""The stored registrations as a live table: upserts, a lifetime and an index by write time.

A write makes its message live for a day; another write of the message replaces the row
and starts the lifetime again.  The index has one narrow row for each live message, with
its write time and the folder that holds its row.  Each micro-batch adds its rows in a new
folder and writes the index anew, so no stored row is read or rewritten to renew or expire
it: what the index doesn't name is gone, and days before its first write aren't opened.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regstream.operators import registrations as reg
from regstream.operators.storage import write_partitioned
from regstream.plans.stored import TTL_SECONDS, stored
from regstream.schemas import DAY_PARTS, MESSAGE_KEY, STORED_COLUMNS, STORED_USERS
from regstream.session import run_folder, use_utc
from regstream.streaming.changes import Versions
from regstream.streaming.registrations import message_stream
from regstream.streaming.runner import batch_log_writer, batch_rows, run

CHANGES = "day date, inserted long, renewed long, expired long"


class LiveTable:
    """Live rows in ``path``, with their index and a log of each day's changes.

    Batches come in the order of their write times; one that is repeated after a stop
    replaces what it did before.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_seconds: int = TTL_SECONDS):
        self.spark, self.path = spark, path
        self.lifetime = F.make_dt_interval(secs=F.lit(ttl_seconds))
        self.versions, self.log = Versions(spark, f"{path}/index"), batch_log_writer(f"{path}/log")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Apply the writes of a batch; a row without a write time is none."""
        part = f"b{batch_id:012d}-{time.time_ns():020d}"
        folder = f"{self.path}/rows/part={part}"
        once = rows.where("created_at IS NOT NULL").dropDuplicates([*MESSAGE_KEY, "created_at"])
        write_partitioned(once, folder, sort_by=["created_at"])
        writes = self.spark.read.schema(rows.schema).parquet(folder) \
            .select(*MESSAGE_KEY, "created_at", F.lit(True).alias("new"), F.lit(part).alias("part"))
        before = self.index(batch_id)
        if before is not None:
            writes = writes.unionByName(before.withColumn("new", F.lit(False)))
        marked = self.versions.write(self._marked(writes), batch_id)
        self.log(self._changes(marked), batch_id)

    def _marked(self, writes: DataFrame) -> DataFrame:
        """Each write with what it did, when its message expired, and whether it is live now."""
        clock = writes.select(F.max("created_at")).scalar()
        # A write that came before is not new again.
        once = writes.groupBy(*MESSAGE_KEY, "created_at").agg(F.min(F.struct("new", "part")).alias("w"))
        in_time = Window.partitionBy(*MESSAGE_KEY).orderBy("created_at")
        end, following = F.col("created_at") + self.lifetime, F.lead("created_at").over(in_time)
        renews = F.coalesce(F.lag("created_at").over(in_time) + self.lifetime > F.col("created_at"), F.lit(False))
        return once.select(
            *MESSAGE_KEY, "created_at", "w.part", "w.new", renews.alias("renews"),
            F.when((end <= clock) & F.coalesce(following >= end, F.lit(True)), end).alias("expired_at"),
            (following.isNull() & (end > clock)).alias("live"))

    @staticmethod
    def _changes(marked: DataFrame) -> DataFrame:
        def change(at: Column, inserted: Column, renewed: Column, expired: Column) -> Column:
            return F.struct(F.to_date(at).alias("day"), inserted.cast("long").alias("inserted"),
                            renewed.cast("long").alias("renewed"), expired.cast("long").alias("expired"))

        new, renews, no = F.col("new"), F.col("renews"), F.lit(False)
        both = F.array(change(F.col("created_at"), new & ~renews, new & renews, no),
                       change(F.col("expired_at"), no, no, ~no))
        return (marked.select(F.inline(both)).where("day IS NOT NULL AND inserted + renewed + expired > 0")
                .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("inserted", "renewed", "expired")]))

    def index(self, batch_id: int = 10 ** 12) -> DataFrame | None:
        """Identity, write time and folder of each message that was live before a batch, or is now."""
        marked = self.versions.before(batch_id)
        return None if marked is None else marked.where("live").select(*MESSAGE_KEY, "created_at", "part")

    def read(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """Live rows, or only those written in [start, end), found through the index."""
        index = self.index()
        if index is None:
            return self.spark.createDataFrame([], STORED_USERS)
        if start is not None:
            index = index.where(F.col("created_at") >= F.lit(start))
        if end is not None:
            index = index.where(F.col("created_at") < F.lit(end))
        first, last = index.select(F.date_format(F.min("created_at"), "yyyyMMdd"),
                                   F.date_format(F.max("created_at"), "yyyyMMdd")).first()
        rows = self.spark.read.schema(StructType([*STORED_USERS, StructField("part", StringType())])).parquet(f"{self.path}/rows") \
            .where(F.concat(*DAY_PARTS).between(first or "", last or ""))
        named = [rows[c].eqNullSafe(index[c]) for c in (*MESSAGE_KEY, "created_at", "part")]
        return rows.join(index, named, "left_semi").select(*STORED_COLUMNS)

    def changes(self) -> DataFrame:
        """Per day on which anything happened: messages inserted, renewed, expired, and live at its end."""
        days = batch_rows(self.spark, f"{self.path}/log", CHANGES).groupBy("day").agg(
            *[F.sum(c).alias(c) for c in ("inserted", "renewed", "expired")])
        # One row per day.
        so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return days.withColumn("live", F.sum(F.col("inserted") - F.col("expired")).over(so_far))


def maintain_live_table_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               **options: str) -> DataFrame:
    """Keep the live registrations current from the topic, and report each day's changes.

    The table starts with the stored registrations, which the first batch brings along.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "live-registrations")
    table = LiveTable(spark, out_dir)
    arriving = reg.to_stored_rows(message_stream(spark, data_dir, **options), clock=F.col("timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STORED_COLUMNS)
        table.write(stored(spark, data_dir).unionByName(rows) if batch_id == 0 else rows, batch_id)

    run(arriving.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(write))
    return table.changes()
