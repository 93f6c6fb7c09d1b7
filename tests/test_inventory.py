"""Operators beyond the jobs: typed parse, generic trend, day reads, live scans, properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regstream.operators import events as ev
from regstream.operators import registrations as reg, storage
from regstream.plans import activity, stored
from regstream.schemas import MESSAGE_ENVELOPE, RECORD_FIELDS
from regstream.session import run_folder
from regstream.streaming import registrations as rs

UTC = dt.timezone.utc


def test_generic_trend_matches_daily_job(spark, sf001):
    table = activity.event_table(spark, sf001).where(F.col("timestamp").isNotNull()) \
        .withColumn("ts", F.timestamp_millis("timestamp"))
    trend = ev.activity_trend(table, "ts", "day", ["event_type"]) \
        .select(F.to_date("bucket").alias("day"), "event_type", "events", "change")
    daily = activity.activity_trend_daily(spark, sf001).select("day", "event_type", "events", "change")
    assert trend.exceptAll(daily).count() == 0 and daily.exceptAll(trend).count() == 0


def test_day_read_prunes_partitions(spark, sf001):
    path = run_folder(spark, "day-prune")
    stored.compact_stored_table(spark, sf001, out_path=path)
    day = storage.read_day(storage.read_stored(spark, path), "2024", "05", "20")
    plan = day._jdf.queryExecution().executedPlan().toString()
    import re

    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "year" in filters and "month" in filters and "day" in filters
    assert day.count() == stored.read_day_partition(spark, sf001).count()


def test_live_scan_equals_live_job(spark, sf001):
    path = run_folder(spark, "live-scan")
    stored.compact_stored_table(spark, sf001, out_path=path)
    as_of = dt.datetime(2024, 5, 31, tzinfo=UTC)
    live = storage.scan_live_table(spark, path, as_of=as_of, view="live_users_test")
    job = stored.scan_live_users(spark, sf001, as_of=as_of)
    assert live.exceptAll(job).count() == 0 and job.exceptAll(live).count() == 0
    assert spark.sql("SELECT count(*) FROM live_users_test").first()[0] == job.count()


def test_dedup_events_flags_one_first_row_per_key(spark, sf001):
    raw = activity.raw_events(spark, sf001)
    flagged = ev.dedup_events(raw)
    assert flagged.where("is_first").count() == raw.select("event_id").distinct().count()


# Text drawn for the round trip: any unicode, including quotes, backslashes and controls.
record_values = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[record_values] * len(RECORD_FIELDS)), min_size=1, max_size=8))
def test_encode_parse_round_trip_property(spark, records):
    df = spark.createDataFrame(
        [("users_created", 0, i, *r) for i, r in enumerate(records)],
        "topic string, partition int, offset bigint, " + ", ".join(f"{f} string" for f in RECORD_FIELDS))
    back = reg.parse_registration_messages(
        reg.encode_json_messages(df).withColumn("timestamp", F.current_timestamp()))
    cols = ["offset", *RECORD_FIELDS]
    assert sorted(back.select(cols).collect()) == sorted(df.select(cols).collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    base = stored.stored(spark, sf001)
    one = storage.upsert_by_key(base.repartition(1))
    many = storage.upsert_by_key(base.repartition(17))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_stream_over_many_files_equals_batch(spark, sf001):
    # The topic's messages written as several files, streamed one file per micro-batch.
    out = run_folder(spark, "stream-files")
    msgs = spark.read.schema(MESSAGE_ENVELOPE).parquet(f"{sf001}/user_messages.parquet")
    msgs.repartition(6).write.parquet(f"{out}/topic")
    from regstream.sources.messages import read_message_stream

    stream = read_message_stream(spark, f"{out}/topic", maxFilesPerTrigger="1")
    rs.start_ingest(stream, f"{out}/table", f"{out}/_ck", clock=F.col("timestamp"))
    streamed = storage.read_stored(spark, f"{out}/table")
    batch = reg.to_stored_rows(msgs.where(F.col("topic") == "users_created"), clock=F.col("timestamp"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
