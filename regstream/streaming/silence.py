"""Alerts for topic partitions that stop sending, and all-clears when they send again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.schemas import MESSAGE_ENVELOPE
from regstream.session import run_folder, use_utc
from regstream.streaming.changes import Versions
from regstream.streaming.runner import batch_log_writer, batch_rows, run, table_stream

SOURCE = ["topic", "partition"]
NOTICES = "topic string, partition int, silent_since timestamp, kind string, resumed_at timestamp"


def silences(spans: DataFrame, clock_us: int, longest_us: int) -> DataFrame:
    """Silences of each source from (source, first_us, last_us, alerted) spans without any inside.

    Returns one row per silence with ``silent_us``, ``resumed_us`` (null while it lasts) and
    ``alerted``, whether its alert has been sent before.  A reported silence also ends where
    a message read out of order shows that there was none.
    """
    order = Window.partitionBy(*SOURCE).orderBy("first_us", "last_us")
    later = spans.withColumn("resumed_us", F.lead("first_us").over(order))
    silent = F.coalesce("resumed_us", F.lit(clock_us)) - F.col("last_us") > longest_us
    return (later.where(silent | (F.col("alerted") & F.col("resumed_us").isNotNull()))
            .select(*SOURCE, F.col("last_us").alias("silent_us"), "resumed_us", "alerted"))


def silence_writer(spark: SparkSession, folder: str, longest_seconds: int):
    """foreachBatch function that logs an alert for each new silence and an all-clear at its end.

    What is kept between batches is one row per source: its latest message, and whether
    the silence since then has been reported.  The clock is the newest message of any
    source, so a silence is noticed as long as another source sends.
    """
    latest, append = Versions(spark, f"{folder}/latest"), batch_log_writer(f"{folder}/notices")
    longest_us = longest_seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        # Messages in one slot are less than the longest pause apart: a busy source travels as its slots.
        sent = F.unix_micros("timestamp")
        spans = (batch.groupBy(*SOURCE, F.floor(sent / longest_us).alias("slot"))
                 .agg(F.min(sent).alias("first_us"), F.max(sent).alias("last_us"))
                 .select(*SOURCE, "first_us", "last_us", F.lit(False).alias("alerted")))
        earlier = latest.before(batch_id)
        if earlier is not None:
            spans = spans.unionByName(earlier)
        spans = spans.checkpoint()
        clock_us = spans.agg(F.max("last_us")).first()[0]
        if clock_us is None:
            return
        found = silences(spans, clock_us, longest_us)
        notices = F.array(F.when(~F.col("alerted"), F.lit("alert")), F.when(F.col("resumed_us").isNotNull(), F.lit("all-clear")))
        append(found.withColumn("kind", F.explode(F.array_compact(notices)))
               .select(*SOURCE, F.timestamp_micros("silent_us").alias("silent_since"), "kind",
                       F.timestamp_micros("resumed_us").alias("resumed_at")), batch_id)
        last = spans.groupBy(*SOURCE).agg(F.max(F.struct("last_us", "alerted")).alias("last"))
        latest.write(last.select(*SOURCE, F.col("last.last_us").alias("first_us"), "last.last_us",
                                 (F.lit(clock_us) - F.col("last.last_us") > longest_us).alias("alerted")), batch_id)

    return write


def silent_source_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         longest_seconds: int = 3600, **options: str) -> DataFrame:
    """Silences of over an hour of every topic partition, reported while they last and when they end."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "silent-sources")
    messages = table_stream(spark, data_dir, "user_messages", MESSAGE_ENVELOPE, **options)
    run(messages.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(silence_writer(spark, out_dir, longest_seconds)))
    alert_at = F.col("silent_since") + F.make_dt_interval(secs=F.lit(longest_seconds))
    return (batch_rows(spark, f"{out_dir}/notices", NOTICES).groupBy(*SOURCE, "silent_since")
            .agg(F.max("resumed_at").alias("resumed_at"))
            .select(*SOURCE, "silent_since", alert_at.alias("alert_at"), "resumed_at")
            .where("resumed_at IS NULL OR resumed_at > alert_at"))
