"""Table laws: upsert idempotence, merge idempotence, TTL, compaction layout, versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regstream.operators import storage
from regstream.operators.events import load_user_events
from regstream.plans import activity, adhoc, stored
from regstream.schemas import STORED_USERS, TABLE_SCHEMAS
from regstream.session import run_folder

UTC = dt.timezone.utc


def test_upsert_is_idempotent(spark, sf001):
    once = stored.upsert_stored_users(spark, sf001)
    twice = storage.upsert_by_key(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_upsert_keeps_latest_write(spark):
    rows = [("t", 0, 1, 10, "old"), ("t", 0, 1, 20, "new"), ("t", 0, 1, 20, "new"), ("t", 1, 1, 5, "x")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v long, p string") \
        .withColumn("created_at", F.timestamp_seconds("v"))
    out = {(r["partition"], r["offset"]): r["p"] for r in storage.upsert_by_key(df).collect()}
    assert out == {(0, 1): "new", (1, 1): "x"}


def test_merge_twice_changes_nothing(spark, sf001):
    first = stored.merge_messages_into_stored(spark, sf001)
    again_path = run_folder(spark, "merge-again")
    from regstream.operators import registrations as reg
    from regstream.plans.messages import topic_messages

    new_rows = reg.to_stored_rows(topic_messages(spark, sf001), clock=F.col("timestamp"))
    storage.merge(first, new_rows, again_path)
    again = storage.read_stored(spark, again_path)
    assert first.count() == again.count()
    assert first.exceptAll(again).count() == 0


def test_ttl_boundary(spark):
    as_of = dt.datetime(2024, 5, 2, tzinfo=UTC)
    df = spark.createDataFrame(
        [(as_of - dt.timedelta(days=1),), (as_of - dt.timedelta(days=1) + dt.timedelta(microseconds=1),),
         (as_of + dt.timedelta(hours=1),)], "created_at timestamp")
    kept = storage.expire_by_ttl(df, as_of, 86_400).count()
    live = storage.expire_by_ttl(df, as_of, 86_400, hide_future=True).count()
    assert kept == 2 and live == 1


def test_purge_leaves_source_unchanged(spark, sf001):
    before = stored.stored(spark, sf001).count()
    purged = stored.purge_expired_rows(spark, sf001)
    assert stored.stored(spark, sf001).count() == before
    assert purged.count() <= before


def test_compacted_files_are_ordered_by_write_time(spark, sf001):
    path = run_folder(spark, "compact-order")
    stored.compact_stored_table(spark, sf001, out_path=path)
    files = (spark.read.parquet(path).withColumn("f", F.input_file_name())
             .withColumn("ts", F.col("created_at")).select("f", "ts", "year", "month", "day"))
    pdf = files.toPandas()
    for _, g in pdf.groupby("f", sort=False):
        assert g["ts"].is_monotonic_increasing
        assert g[["year", "month", "day"]].drop_duplicates().shape[0] == 1


def test_create_table_as_refuses_existing_unless_replacing(spark, sf001):
    name = "regstream_test_ctas"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = stored.create_table_as(spark, sf001, name=name)
    assert first.count() > 0
    with pytest.raises(Exception):
        stored.create_table_as(spark, sf001, name=name)
    assert stored.create_table_as(spark, sf001, name=name, replace=True).count() == first.count()
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_event_table_rerun_upserts_into_next_version(spark, sf001):
    path = run_folder(spark, "events-versions")
    v1 = activity.load_user_events(spark, sf001, out_path=path)
    v2 = activity.load_user_events(spark, sf001, out_path=path)
    assert v1.count() == v2.count() == v2.select("event_id").distinct().count()
    comparable = [F.to_json("event_data").alias("event_data") if c == "event_data" else F.col(c)
                  for c in v1.columns]
    assert v1.select(comparable).exceptAll(v2.select(comparable)).count() == 0


def test_event_table_rerun_skips_an_incomplete_version(spark, sf001):
    import os

    path = run_folder(spark, "events-incomplete")
    v1 = activity.load_user_events(spark, sf001, out_path=path)
    local = path.replace("file:", "")
    os.makedirs(f"{local}/v000002")  # what a write that died half-way leaves: no _SUCCESS
    v3 = activity.load_user_events(spark, sf001, out_path=path)
    assert os.path.exists(f"{local}/v000003/_SUCCESS")
    assert v3.count() == v1.count()


def test_upsert_with_a_hot_key_holding_a_third_of_rows(spark):
    # One message stored 20,000 times in two versions across many partitions, among unique ones.
    hot = spark.range(20_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                     F.lit(1).cast("bigint").alias("offset"),
                                     F.when(F.col("id") % 2 == 0, F.lit(10)).otherwise(F.lit(20)).alias("v"))
    rest = spark.range(40_000).select(F.lit("t").alias("topic"), F.lit(1).alias("partition"),
                                      F.col("id").alias("offset"), F.lit(5).alias("v"))
    df = hot.unionByName(rest).withColumn("created_at", F.timestamp_seconds("v")).repartition(16)
    out = storage.upsert_by_key(df)
    assert out.count() == 40_001
    assert out.where("partition = 0").select("v").first()[0] == 20


def test_live_tables_show_latest_rows_and_shuffle_no_expired_ones(spark, tmp_path):
    now = dt.datetime(2024, 5, 31)

    def write(offset: int, hours_ago: float, email: str | None) -> tuple:
        values = {"email": email, "created_at": now - dt.timedelta(hours=hours_ago), "year": "2024", "month": "05", "day": "30",
                  "topic": "t", "partition": 0, "offset": offset}
        return tuple(values.get(c) for c in STORED_USERS.names)

    users = [write(0, 48, "a@x"), write(0, 2.5, " A@x"), write(0, 2.5, " A@x"),  # written again before it expired
             write(1, 2.5, "b@x"), write(2, 2.5, None), write(3, 23.9, "a@x"),
             write(4, 24, "a@x"),  # expired just now
             write(5, 3, "a@x"), write(5, -1, "a@x")]  # its latest write lies ahead
    accounts = [(1, "A", "A", "a@X ", None, None, now), (2, "A", "A", "a@x", None, None, now), (3, "B", "B", "b@x", None, None, now)]
    # The event moves from user 3 to user 1 with its second delivery.
    events = [("e", 3, "click", {"page": "/"}, 0, now), ("e", 1, "click", {"page": "/"}, 0, now + dt.timedelta(hours=1))]
    for name, rows in {"created_users": users, "user_accounts": accounts, "user_events": events}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = adhoc.live_tables_sql(spark, str(tmp_path)).collect()
    assert {(r["hour"].day, r["hour"].hour, *tuple(r)[1:]) for r in found} == {(30, 21, 3, 2, 1), (30, 0, 1, 1, 1)}
    plan = stored.scan_live_users(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(created_at" in plan


def test_event_day_is_derived_after_the_shuffle(spark, sf0001):
    events = load_user_events(activity.raw_events(spark, sf0001))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "event_day" not in plan.partition("Exchange hashpartitioning(event_id")[2]
    assert events.where("NOT event_day <=> to_date(timestamp_millis(timestamp))").count() == 0
