"""Streaming jobs over activity events: the event table, live KPIs and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.operators import events as ev
from regstream.schemas import RAW_EVENTS, USER_EVENTS_TABLE_COLUMNS
from regstream.session import run_folder, use_utc
from regstream.streaming.changes import change_writer, keep_sessions, open_sessions
from regstream.streaming.runner import batch_log_writer, batch_rows, run, table_stream


def event_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """Raw activity events (``user_events`` files) as a stream."""
    return table_stream(spark, data_dir, "user_events", RAW_EVENTS, **options)


def ingest_user_events_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              delay: str = "24 hours") -> DataFrame:
    """Normalise raw events, drop repeated rows within ``delay`` and append to the event table.

    Later deliveries of an event are stored too, and reading the table keeps the
    latest of each, by the rule of the batch table.  The event time for
    deduplication is the ingest time; the table is partitioned by event day; the
    checkpoint makes a restart add no rows.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "ingest-events")
    content = F.to_json(F.struct("user_id", "event_type", "timestamp", F.unix_micros("created_at").alias("created"),
                                 F.sort_array(F.map_entries("event_data")).alias("entries")))
    unique = (ev.shape_events(event_stream(spark, data_dir))
              .withColumn("copy", F.md5(content))
              .withWatermark("created_at", delay)
              .dropDuplicatesWithinWatermark(["event_id", "copy"])
              .select(*USER_EVENTS_TABLE_COLUMNS))
    writer = unique.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").partitionBy("event_day")
    run(writer, f"{out_dir}/user_events")
    return ev.latest_events(spark.read.schema(unique.schema).parquet(f"{out_dir}/user_events")) \
        .select(*USER_EVENTS_TABLE_COLUMNS)


def realtime_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  size: str = "5 minutes", delay: str = "4 days", **options: str) -> DataFrame:
    """Events and exact distinct users per 5-minute window and type, updated every batch.

    Each micro-batch appends to a log by how much it changed the count of every window,
    type and user, so a busy window is spread over its users; an event that is delivered
    again with other content is withdrawn where it counted before.  Reading the log gives
    the current figures at any time.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "realtime-kpis")
    append = batch_log_writer(f"{out_dir}/log")

    def count(changes: DataFrame, batch_id: int, clock_us: int) -> None:
        append(changes.where("timestamp IS NOT NULL")
               .groupBy(F.window(F.timestamp_millis("timestamp"), size).alias("w"), "event_type", "user_id")
               .agg(F.sum("change").alias("events"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "event_type", "user_id", "events"), batch_id)

    writer = event_stream(spark, data_dir, **options).writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .foreachBatch(change_writer(spark, out_dir, delay, count))
    run(writer)
    return kpis_from_log(spark, f"{out_dir}/log")


def kpis_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Per window and type: events and distinct non-null users, from the log of changes."""
    log = batch_rows(spark, log_path, "window_start timestamp, window_end timestamp, event_type string, "
                                      "user_id bigint, events bigint")
    per_user = log.groupBy("window_start", "window_end", "event_type", "user_id").agg(F.sum("events").alias("events"))
    return (per_user.where("events > 0").groupBy("window_start", "window_end", "event_type")
            .agg(F.sum("events").alias("events"), F.count("user_id").alias("users")))


def user_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         gap_seconds: int = ev.SESSION_GAP_SECONDS, delay: str = "4 days", **options: str) -> DataFrame:
    """Streaming sessions with a 30-minute gap; late and replaced events change open sessions.

    Sessions that nothing can change any more are appended to the session table, and only
    the event times of open ones are kept.  The result holds both, so it equals the batch
    sessions at any time.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "sessions-stream")
    keep = keep_sessions(spark, out_dir, delay, gap_seconds, batch_log_writer(f"{out_dir}/closed"))
    writer = event_stream(spark, data_dir, **options).writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .foreachBatch(change_writer(spark, out_dir, delay, keep))
    run(writer)
    closed = batch_rows(spark, f"{out_dir}/closed", "user_id bigint, session_start timestamp, session_end timestamp, "
                                                    "event_count bigint")
    still_open = open_sessions(spark, out_dir, gap_seconds)
    return closed if still_open is None else closed.unionByName(still_open)
