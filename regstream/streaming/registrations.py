"""Streaming registration ingest: topic -> parsed, stamped, day-partitioned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions import timefmt
from regstream.operators import registrations as reg
from regstream.operators import storage
from regstream.schemas import DAY_PARTS, MESSAGE_ENVELOPE, MESSAGE_KEY, PAYLOAD_FIELDS, RECORD_FIELDS
from regstream.session import path_exists, run_folder, shared_root, use_utc
from regstream.streaming.runner import batch_log_writer, batch_rows, latest_versions, run, table_stream

ORIGINAL_KEY = ["year", "month", "day", "created_at"]


def message_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """The registration topic's stand-in (``user_messages`` files) as a stream."""
    return table_stream(spark, data_dir, "user_messages", MESSAGE_ENVELOPE, **options) \
        .where(F.col("topic") == "users_created")


def start_ingest(messages: DataFrame, table_path: str, checkpoint: str,
                 clock: Column | None = None, bounded: bool = True, fmt: str = "parquet",
                 **sink_options: str):
    """Write the parsed, stamped messages to the day-partitioned table, batch by batch.

    The stream position lives in ``checkpoint``: a restart resumes after the
    last committed batch and a rerun with no new input adds nothing; without a
    checkpoint the topic is read from its earliest message.  Other sinks
    (for example a Cassandra connector) are chosen by ``fmt`` and options.
    """
    rows = reg.to_stored_rows(messages, clock=clock)
    path = table_path if fmt in ("parquet", "orc", "json", "csv") else None
    return write_table_stream(rows, path, checkpoint, fmt, bounded=bounded, **sink_options)


def write_table_stream(rows: DataFrame, table_path: str | None, checkpoint: str, fmt: str = "parquet",
                       partition_by: list[str] = DAY_PARTS, bounded: bool = True, **options: str):
    """Append each micro-batch of ``rows`` to a table, keeping progress in ``checkpoint``.

    Default append mode and trigger; a bounded run stops after everything
    available.  ``fmt`` and options pass through to other sinks (for example
    a Cassandra connector with its keyspace, table and ttl options).
    """
    writer = (rows.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**options))
    if table_path is not None:
        writer = writer.partitionBy(*partition_by)
    return run(writer, table_path, bounded)


def ingest_users(messages: DataFrame, table_path: str, checkpoint: str, clock: Column | None = None,
                 bounded: bool = False):
    """The whole ingest job: topic stream -> parsed, stamped, day-partitioned table, until stopped.

    Restarting with the same checkpoint resumes after the last committed batch
    (and replays the topic from its earliest message when there is none).
    """
    return start_ingest(messages, table_path, checkpoint, clock=clock, bounded=bounded)


def resume_from_checkpoint(spark: SparkSession, topic_path: str, table_path: str, checkpoint: str,
                           clock: Column | None = None, fmt: str = "parquet", **source_options: str):
    """Run the ingest on ``checkpoint``: continue after its last committed batch.

    With no checkpoint yet the topic is read from its earliest message; a run
    with no new input commits nothing and adds no rows.  Returns when all
    available messages are processed.
    """
    from regstream.sources.messages import read_message_stream

    messages = read_message_stream(spark, topic_path, fmt=fmt, **source_options)
    return start_ingest(messages, table_path, checkpoint, clock=clock, bounded=True)


def ingest_registrations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming ingest of the registration topic into the stored table, bounded run.

    The ingest clock is the message send time, which makes runs reproducible.
    The stored table is keyed by message identity, so reading it back with the
    upsert gives one row per message even if a batch was written twice.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "ingest")
    table = f"{out_dir}/created_users"
    storage.ensure_table(spark, f"created_users_{out_dir.rsplit('-', 1)[-1]}", table,
                         database="regstream",
                         database_location=f"{shared_root(spark)}/regstream/regstream.db")
    start_ingest(message_stream(spark, data_dir), table, f"{out_dir}/_checkpoint",
                 clock=F.col("timestamp"))
    return storage.upsert_by_key(storage.read_stored(spark, table))


def ingest_registrations_original_key(spark: SparkSession, data_dir: str,
                                       out_dir: str | None = None) -> DataFrame:
    """The ingest stored under the original key (day parts and created_at only).

    created_at is the send time truncated to the hour, standing for one
    micro-batch per hour; under that key the last write (highest partition,
    offset) overwrites every other message of the same batch, as the original
    table did.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "ingest-original-key")
    table = f"{out_dir}/created_users"
    start_ingest(message_stream(spark, data_dir), table, f"{out_dir}/_checkpoint",
                 clock=F.date_trunc("hour", F.col("timestamp")))
    kept = storage.upsert_by_key(storage.read_stored(spark, table), key=ORIGINAL_KEY,
                                 version=["partition", "offset"])
    return kept.select(*ORIGINAL_KEY, *PAYLOAD_FIELDS, *MESSAGE_KEY)


def dedup_registrations_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               delay: str = "24 hours") -> DataFrame:
    """Streaming removal of re-sent records by record id within ``delay`` of send time.

    State holds each id until the watermark passes it, so it stays bounded.
    Messages without an id are keyed by their own identity and always pass.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "dedup-registrations")
    parsed = reg.parse_registration_messages(message_stream(spark, data_dir))
    keyed = parsed.withColumn("_dedup", F.coalesce(
        F.col("id"), F.concat_ws("/", F.lit("msg"), *[F.col(c).cast("string") for c in MESSAGE_KEY])))
    unique = (keyed.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["_dedup"])
              .select(*MESSAGE_KEY, "id", "first_name", "last_name", "email", "username",
                      "registered_date"))
    writer = unique.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    run(writer, f"{out_dir}/records")
    return spark.read.schema(unique.schema).parquet(f"{out_dir}/records")


def realtime_signups_per_window(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                size: str = "10 minutes", delay: str = "1 hour") -> DataFrame:
    """Streaming count of registration messages and parse failures per window of send time.

    Update mode emits each window's new totals after every batch; the log of
    emissions is read back as the latest total per window.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "signups-per-window")
    parsed = reg.parse_registration_messages(message_stream(spark, data_dir))
    all_null = F.lit(True)
    for f in RECORD_FIELDS:
        all_null = all_null & F.col(f).isNull()
    counts = (parsed.withWatermark("timestamp", delay)
              .groupBy(F.window("timestamp", size).alias("w"))
              .agg(F.count("*").alias("messages"), F.count_if(all_null).alias("parse_failures"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "parse_failures"))
    writer = counts.writeStream.outputMode("update") \
        .option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .foreachBatch(batch_log_writer(f"{out_dir}/log"))
    run(writer)
    return latest_versions(spark, f"{out_dir}/log", ["window_start"]) \
        .select("window_start", "window_end", "messages", "parse_failures")


def timed_registrations(messages: DataFrame, delay: str) -> DataFrame:
    """Registrations with a usable date: ``registration``, ``registered``, ``sent``, ``too_late``.

    Copies of a record share ``registration``; a message without a record id is one by itself.
    """
    parsed = reg.parse_registration_messages(messages, ["id", "registered_date"])
    alone = F.concat_ws("/", F.lit("message"), *[F.col(c).cast("string") for c in MESSAGE_KEY])
    return (parsed.select(F.coalesce(F.concat(F.lit("id/"), "id"), alone).alias("registration"),
                          timefmt.parse_iso_utc(F.col("registered_date")).alias("registered"),
                          F.col("timestamp").alias("sent"))
            .where("registered IS NOT NULL")
            .withColumn("too_late", F.col("sent") > F.col("registered") + F.expr(f"INTERVAL {delay}")))


def registrations_per_hour_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  delay: str = "4 days", **options: str) -> DataFrame:
    """Registrations per hour of their own date, and how many of them were sent after that hour.

    A registration that is sent more than ``delay`` after its date is not counted but goes
    to a side table (see ``too_late_registrations``).  The watermark follows the earlier of
    date and send time, so one dated in the future makes no other one late.  State holds a
    registration until the watermark passes it; each batch appends new first send times to
    a log, from which the counts can be read at any time.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "registrations-per-hour")
    rows = timed_registrations(message_stream(spark, data_dir, **options), delay)
    # Half a day more than the delay, for messages that are read out of order.
    first_sent = (rows.where("NOT too_late").withColumn("clock", F.least("registered", "sent"))
                  .withWatermark("clock", f"{delay} 12 hours")
                  .groupBy("clock", "registration", "registered").agg(F.min("sent").alias("sent")))
    run(first_sent.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(batch_log_writer(f"{out_dir}/log")))
    run(rows.where("too_late").drop("too_late").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_late_checkpoint"), f"{out_dir}/too_late")
    hour = F.date_trunc("hour", "registered")
    return (counted_registrations(spark, out_dir).groupBy(hour.alias("window_start"))
            .agg(F.count("*").alias("registrations"),
                 F.count_if(F.col("sent") >= hour + F.expr("INTERVAL 1 HOUR")).alias("late"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "registrations", "late"))


def counted_registrations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each counted registration once, with the time that it was first sent."""
    log = batch_rows(spark, f"{out_dir}/log", "clock timestamp, registration string, registered timestamp, sent timestamp")
    return log.groupBy("registration", "registered").agg(F.min("sent").alias("sent"))


def too_late_registrations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Registrations beyond the delay, once each; late copies of counted ones are none."""
    late = spark.read.schema("registration string, registered timestamp, sent timestamp").parquet(f"{out_dir}/too_late")
    return (late.groupBy("registration", "registered").agg(F.min("sent").alias("sent"))
            .join(counted_registrations(spark, out_dir), ["registration", "registered"], "left_anti"))


def batch_writer(table_path: str, rejects_path: str):
    """foreachBatch function writing each micro-batch once per batch id.

    Rows are conformed to the stored schema (absent columns become null, extra
    ones are dropped).  Rows that cannot be stored (no day partition or no
    message identity) go to the reject table instead of being skipped.  A batch
    that this query has committed is not written again; a batch that failed half-way is
    rewritten, and the table's key (message identity) makes the copies collapse
    on read.  Write errors propagate and fail the query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch ids begin at 0 again with a new checkpoint, which also gives the query a new id.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        marker = f"{table_path}/_batches/{query}/{batch_id}"
        if path_exists(spark, marker):
            return
        conformed = reg.conform_columns(batch)
        bad = F.lit(False)
        for c in DAY_PARTS + MESSAGE_KEY:
            bad = bad | F.col(c).isNull()
        conformed = conformed.withColumn("_bad", bad).persist()
        try:
            conformed.where(~F.col("_bad")).drop("_bad") \
                .write.mode("append").partitionBy(*DAY_PARTS).parquet(table_path)
            conformed.where(F.col("_bad")).drop("_bad") \
                .withColumn("batch_id", F.lit(batch_id).cast("long")) \
                .write.mode("append").parquet(rejects_path)
        finally:
            conformed.unpersist()
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)
    return write


def write_registrations_batched(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Write parsed registrations to the stored table micro-batch by micro-batch, idempotently."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "batched-ingest")
    opts = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    rows = reg.to_stored_rows(message_stream(spark, data_dir, **opts), clock=F.col("timestamp"))
    writer = rows.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .foreachBatch(batch_writer(f"{out_dir}/created_users", f"{out_dir}/rejects"))
    run(writer)
    return storage.upsert_by_key(storage.read_stored(spark, f"{out_dir}/created_users"))
