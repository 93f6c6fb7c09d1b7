"""Data-quality jobs over registration messages and raw activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions import timefmt
from regstream.operators import quality as q
from regstream.operators import registrations as reg
from regstream.operators.repairs import repair_messages
from regstream.operators.storage import append_missing, write_partitioned
from regstream.plans.messages import topic_messages
from regstream.schemas import CRITICAL_FIELDS, DAY_PARTS, MESSAGE_KEY, PAYLOAD_FIELDS, RECORD_FIELDS
from regstream.session import path_exists, run_folder, use_utc
from regstream.sources.tables import read_table


def checked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.with_message_checks(topic_messages(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that do not parse as a JSON object, and the required keys each one lacks."""
    use_utc(spark)
    return checked_messages(spark, data_dir).select(*MESSAGE_KEY, "unparseable", "missing_fields")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose JSON value is not a string, per parseable message."""
    use_utc(spark)
    return (checked_messages(spark, data_dir).where(~F.col("unparseable"))
            .select(*MESSAGE_KEY, "wrong_type_fields"))


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format flags for email, phone, post code, picture URL and registration date."""
    use_utc(spark)
    return checked_messages(spark, data_dir).select(
        *MESSAGE_KEY, "email_ok", "phone_ok", "post_code_ok", "picture_ok", "registered_date_ok")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed-set and bound flags for gender, post code, phone and registration time."""
    use_utc(spark)
    return checked_messages(spark, data_dir).select(
        *MESSAGE_KEY, "gender_ok", F.col("post_code_range_ok").alias("post_code_ok"),
        F.col("phone_range_ok").alias("phone_ok"), "registered_ok")


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send day: messages, incomplete ones, and nulls per critical field."""
    use_utc(spark)
    checked = checked_messages(spark, data_dir)
    return (checked.groupBy(timefmt.utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count("*").alias("messages"), F.count_if("incomplete").alias("incomplete"),
                 *[F.count_if(F.col(f).isNull()).alias(f"null_{f}") for f in CRITICAL_FIELDS]))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest latency per registration day and the share of messages within the SLA."""
    use_utc(spark)
    fresh = q.with_freshness(checked_messages(spark, data_dir).where(F.col("reg_ts").isNotNull()))
    return (fresh.groupBy(timefmt.utc_day(F.col("reg_ts")).alias("day"))
            .agg(F.count("*").alias("messages"), F.max("latency_ms").alias("max_latency_ms"),
                 F.count_if("within_sla").alias("within_sla"),
                 F.count_if("late_48h").alias("late_48h"))
            .select("day", "messages", "max_latency_ms", "within_sla",
                    (F.col("within_sla") / F.col("messages")).alias("share_within_sla"),
                    "late_48h"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registration check with its violation count, from a single pass.

    Duplicates count every copy after the first of each record id: messages
    with an id minus distinct ids.
    """
    use_utc(spark)
    checked = q.with_freshness(checked_messages(spark, data_dir))
    counts = checked.agg(
        F.count("*").alias("checked"),
        F.count_if("unparseable").alias("unparseable"),
        F.count_if(F.size("missing_fields") > 0).alias("missing_field"),
        F.count_if(F.size("wrong_type_fields") > 0).alias("wrong_type"),
        F.count_if(~F.col("email_ok")).alias("bad_email"),
        F.count_if(~F.col("phone_ok")).alias("bad_phone"),
        F.count_if(~F.col("post_code_ok")).alias("bad_post_code"),
        F.count_if(~F.col("gender_ok")).alias("bad_gender"),
        F.count_if("incomplete").alias("incomplete"),
        (F.count("id") - F.count_distinct("id")).alias("duplicate"),
        F.count_if("late_48h").alias("late_48h"),
    )
    names = ["unparseable", "missing_field", "wrong_type", "bad_email", "bad_phone",
             "bad_post_code", "bad_gender", "incomplete", "duplicate", "late_48h"]
    stack = "stack({n}, {pairs}) as (check_name, violations)".format(
        n=len(names), pairs=", ".join(f"'{c}', `{c}`" for c in names))
    return counts.selectExpr(stack, "checked")


def quarantine_invalid_registrations(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Strict ingest: valid messages to the stored table, the rest with reasons to quarantine.

    Messages are checked once; the checked rows (identity, send time, raw text,
    parsed fields, verdict) are persisted and the stored table, the quarantine
    table and the verdict list are all written from them, with no second parse
    and no join.  Every message gets exactly one verdict, so accepted plus
    rejected equals the input.
    """
    from pyspark import StorageLevel

    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "strict-ingest")
    checked = (q.quarantine_reasons(q.with_message_checks(topic_messages(spark, data_dir)))
               .select(*MESSAGE_KEY, "timestamp", "value", *PAYLOAD_FIELDS, "accepted", "reasons")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        accepted = reg.stored_rows_from_parsed(checked.where("accepted"), clock=F.col("timestamp"))
        write_partitioned(accepted, f"{out_dir}/stored")
        (checked.where(~F.col("accepted"))
         .select(*MESSAGE_KEY, "timestamp", "value", "reasons")
         .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
        verdicts = checked.select(*MESSAGE_KEY, "accepted", "reasons")
        verdicts.write.mode("errorifexists").parquet(f"{out_dir}/verdicts")
    finally:
        checked.unpersist()
    return spark.read.schema(verdicts.schema).parquet(f"{out_dir}/verdicts")


def repair_quarantined_registrations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair quarantined messages: the repaired ones join the stored table, the rest stay in quarantine.

    Runs the strict ingest first where ``out_dir`` holds none yet.  Repaired rows are added to
    its stored table, and what cannot be repaired to ``unrepaired`` with the raw text and
    the reasons left.  Messages that are there already are not added again.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "repairs")
    if not path_exists(spark, f"{out_dir}/verdicts/_SUCCESS"):
        quarantine_invalid_registrations(spark, data_dir, out_dir)
    rejected = spark.read.parquet(f"{out_dir}/quarantine")
    judged = repair_messages(rejected.select(
        *MESSAGE_KEY, "timestamp", "value", F.array_contains("reasons", "unparseable").alias("unparseable")))
    repaired = reg.stored_rows_from_parsed(judged.where("repaired"), clock=F.col("timestamp"))
    append_missing(repaired, f"{out_dir}/stored", DAY_PARTS)
    append_missing(judged.where("NOT repaired").select(*MESSAGE_KEY, "timestamp", "value", "reasons"),
                   f"{out_dir}/unrepaired")
    return judged.select(*MESSAGE_KEY, "repaired", "reasons", *RECORD_FIELDS)


def check_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day: raw events with unknown types, no time or user, bad amounts, repeats.

    A repeat is a row whose event_id appeared in an earlier row by created_at:
    every row but the first of each event_id.  Per day that is the day's rows
    minus the event_ids whose first row falls on that day, so both parts are
    plain hash aggregates and no event_id's rows need sorting.
    """
    use_utc(spark)
    raw = read_table(spark, data_dir, "user_events")
    flagged = q.with_event_checks(raw)
    per_day = (flagged.groupBy(timefmt.utc_day(F.col("created_at")).alias("day"))
               .agg(F.count("*").alias("events"),
                    F.count_if("unknown_type").alias("unknown_type"),
                    F.count_if("null_timestamp").alias("null_timestamp"),
                    F.count_if("null_user").alias("null_user"),
                    F.count_if("bad_amount").alias("bad_amount")))
    firsts = (raw.groupBy("event_id").agg(F.min("created_at").alias("first"))
              .groupBy(timefmt.utc_day(F.col("first")).alias("day"))
              .agg(F.count("*").alias("_firsts")))
    return (per_day.join(firsts, "day", "left")
            .withColumn("repeated_event_id", F.col("events") - F.coalesce("_firsts", F.lit(0)))
            .drop("_firsts"))
