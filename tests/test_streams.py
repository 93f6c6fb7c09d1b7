"""Streaming jobs: final results equal the batch ones, state stays bounded, restarts add nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from regstream.operators.events import load_user_events, sessionize
from regstream.plans import activity, messages
from regstream.schemas import MESSAGE_ENVELOPE, RAW_EVENTS, TABLE_SCHEMAS
from regstream.session import run_folder
from regstream.streaming import events as es
from regstream.streaming import registrations as rs
from regstream.streaming.enriched import DayTable, account_shares, enrich, enrich_events_stream, most_active_users
from regstream.streaming.silence import silent_source_alerts


def test_event_stream_matches_event_table_and_restart_adds_nothing(spark, sf001):
    out = run_folder(spark, "events-stream")
    streamed = es.ingest_user_events_stream(spark, sf001, out_dir=out)
    cols = ["event_id", "user_id", "event_type", "event_data", "timestamp", "event_day"]
    batch = load_user_events(activity.raw_events(spark, sf001)).select(*cols)
    s = streamed.select(*cols).withColumn("event_data", F.to_json("event_data"))
    b = batch.withColumn("event_data", F.to_json("event_data"))
    assert streamed.count() == batch.count()
    assert s.exceptAll(b).count() == 0
    again = es.ingest_user_events_stream(spark, sf001, out_dir=out)
    assert again.count() == streamed.count()


def test_dedup_stream_keeps_one_row_per_id_and_all_null_ids(spark, sf001):
    got = rs.dedup_registrations_stream(spark, sf001)
    parsed = messages.parsed_messages(spark, sf001)
    ids = parsed.where(F.col("id").isNotNull()).select("id").distinct().count()
    null_ids = parsed.where(F.col("id").isNull()).count()
    assert got.where(F.col("id").isNotNull()).count() == ids
    assert got.where(F.col("id").isNotNull()).select("id").distinct().count() == ids
    assert got.where(F.col("id").isNull()).count() == null_ids


def batched_events(spark, folder, rows: list[list[tuple]]) -> str:
    """A data folder whose event table has one file per list of rows, in that order."""
    for part in rows:
        spark.createDataFrame(
            [(i, user, kind, None, ms, dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour)) for i, user, kind, ms, hour in part],
            RAW_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/user_events.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory) -> str:
    """Made-up events over four batches, with replaced, repeated and future ones."""
    june = 1_717_200_000_000
    hour, day = 3_600_000, 86_400_000
    rows = [
        [("a", 1, "click", june, 1), ("b", 1, "click", june + 60_000, 1), ("c", 2, " View", june, 1),
         ("future", 3, "click", june + 3000 * day, 1), ("n", None, "click", june, 1)],
        # a moves to another user, b to another time, c is repeated unchanged, d joins a's old session
        [("a", 2, "click", june, 2), ("b", 1, "view", june + 5 * hour, 2), ("c", 2, "view", june, 2), ("d", 1, "click", june, 3)],
        # an older copy changes nothing, and an event may lose its time
        [("a", 9, "click", june, 1), ("d", 1, "click", None, 4), ("e", 2, "click", june + 20 * day, 24 * 20)],
        [("f", 2, "view", june + 20 * day, 24 * 20 + 1)],
    ]
    return batched_events(spark, tmp_path_factory.mktemp("deliveries"), rows)


def test_replaced_and_future_events_over_several_batches(spark, deliveries):
    data = deliveries
    raw = activity.raw_events(spark, data)
    table = load_user_events(raw)
    out = run_folder(spark, "changes")
    streamed = es.user_sessions_stream(spark, data, out_dir=out, maxFilesPerTrigger="1")
    sessions = sorted(map(tuple, sessionize(table).collect()))
    assert sorted(map(tuple, streamed.collect())) == sessions
    # Sessions of the first days were closed on the way, and a restart changes nothing.
    assert spark.read.parquet(f"{out}/closed").count() == 2
    assert sorted(map(tuple, es.user_sessions_stream(spark, data, out_dir=out).collect())) == sessions
    expected = table.where("timestamp IS NOT NULL").groupBy(
        F.window(F.timestamp_millis("timestamp"), "5 minutes")["start"].alias("window_start"), "event_type") \
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    kpis = es.realtime_kpis(spark, data, maxFilesPerTrigger="1").select(expected.columns)
    assert sorted(map(tuple, kpis.collect())) == sorted(map(tuple, expected.collect()))


def test_enriched_table_follows_events_that_move_to_another_day(spark, deliveries):
    spark.createDataFrame([(1, "A", "B", None, None, " fr", dt.datetime(2024, 1, 1)), (2, "C", "D", None, None, None, dt.datetime(2024, 1, 2))],
                          TABLE_SCHEMAS["user_accounts"]).write.mode("overwrite").parquet(f"{deliveries}/user_accounts.parquet")
    spark.createDataFrame([("FR", "France", "Europe")], TABLE_SCHEMAS["nationality_codes"]) \
        .write.mode("overwrite").parquet(f"{deliveries}/nationality_codes.parquet")
    out = run_folder(spark, "enriched")
    columns = ["event_id", "user_id", "event_type", "timestamp", "event_day", "created_at"]
    expected = sorted(map(str, load_user_events(activity.raw_events(spark, deliveries)).select(columns).collect()))
    for _ in range(2):  # the second run has no new input
        rows = enrich_events_stream(spark, deliveries, out_dir=out, maxFilesPerTrigger="1")
        assert sorted(map(str, rows.select(columns).collect())) == expected
    assert {(r["user_id"], r["known_account"], r["country"]) for r in rows.collect()} == {
        (1, True, "France"), (2, True, None), (3, False, None), (None, False, None)}
    # The last batch holds one event, and wrote its day only.
    last = spark.read.parquet(f"{out}/events/days").groupBy("batch").count().orderBy(F.desc("batch")).first()
    assert last["count"] == 1


def test_first_batch_meets_by_event_id_once(spark, tmp_path, monkeypatch):
    june, day = 1_717_200_000_000, 86_400_000
    # a is delivered again with another day and user in the same batch; c has neither user nor time.
    data = batched_events(spark, tmp_path, [[("a", 1, "click", june, 1), ("a", 2, "click", june + day, 2), ("a", 2, "click", june + day, 2),
                                             ("b", 1, "view", june + 3 * day, 1), ("c", None, "view", None, 1)]])
    spark.createDataFrame([(1, "A", "B", None, None, "FR", dt.datetime(2024, 1, 1))], TABLE_SCHEMAS["user_accounts"]) \
        .write.parquet(f"{data}/user_accounts.parquet")
    spark.createDataFrame([("FR", "France", "Europe")], TABLE_SCHEMAS["nationality_codes"]).write.parquet(f"{data}/nationality_codes.parquet")
    plans, replace = [], DayTable.replace

    def noted(self, days, rows, *args, **options):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(self, days, rows, *args, **options)

    monkeypatch.setattr(DayTable, "replace", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # accounts as they join when there are many
    try:
        rows = enrich_events_stream(spark, data).select("event_id", "user_id", F.col("event_day").cast("string"), "country").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, rows)) == [("a", 2, "2024-06-02", None), ("b", 1, "2024-06-04", "France"), ("c", None, None, None)]
    assert [plan.count("Exchange hashpartitioning(event_id") for plan in plans] == [1]


def test_events_of_one_user_are_enriched_in_several_tasks(spark):
    events = spark.range(1000).selectExpr("cast(id as string) event_id", "if(id < 900, 7L, null) user_id")
    accounts = spark.sql("SELECT 7L user_id, timestamp'2024-01-01' account_created_at, 'France' country, 'Europe' region")
    rows = enrich(events, accounts.hint("merge")).withColumn("task", F.spark_partition_id())
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = rows.groupBy("task", "known_account").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in found if r["known_account"]) == 900
    assert sum(r["count"] for r in found) == 1000
    assert max(r["count"] for r in found) < 450


def test_only_accounts_of_heavy_users_are_repeated(spark):
    users = [7] * 50 + [8, 8, 9, None, None, None]
    events = spark.createDataFrame([(str(i), user) for i, user in enumerate(users)], "event_id string, user_id long")
    accounts = spark.sql("SELECT id user_id, timestamp'2024-01-01' account_created_at, 'France' country, 'Europe' region FROM range(9)")
    heavy = most_active_users(events, n=1)
    assert heavy == [7]
    assert account_shares(accounts, heavy, spread=32).count() == 8 + 32
    for some in (heavy, [], None):
        rows = enrich(events, accounts, heavy=some).groupBy("user_id", "known_account", "country").count().collect()
        assert {tuple(r) for r in rows} == {(7, True, "France", 50), (8, True, "France", 2), (9, False, None, 1), (None, False, None, 3)}


def test_registrations_dated_in_the_future_make_no_other_late(spark, tmp_path):
    def sent(day: int, offset: int, id_: str | None, registered: str) -> tuple:
        # Made-up messages.
        value = json.dumps({"id": id_, "registered_date": f"{registered}:00Z"}).encode()
        return None, value, "users_created", 0, offset, dt.datetime(2024, 6, day), 0

    batches = [[sent(1, 0, "a", "2024-05-31T23:30"), sent(1, 1, "future", "2031-01-01T00:00")],
               [sent(2, 2, "b", "2024-06-01T23:59"), sent(2, 3, "a", "2024-05-31T23:30"), sent(2, 4, None, "2024-05-31T23:10")],
               [sent(9, 5, "a", "2024-05-31T23:30"), sent(9, 6, "c", "2024-06-01T10:00"), sent(9, 7, "future", "2031-01-01T00:00")]]
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_messages.parquet")
    out = run_folder(spark, "hours")
    for _ in range(2):
        hours = rs.registrations_per_hour_stream(spark, str(tmp_path), out_dir=out, maxFilesPerTrigger="1").collect()
        assert {(str(r["window_start"]), r["registrations"], r["late"]) for r in hours} == {
            ("2024-05-31 23:00:00", 2, 2), ("2024-06-01 23:00:00", 1, 1), ("2031-01-01 00:00:00", 1, 0)}
        assert [r["registration"] for r in rs.too_late_registrations(spark, out).collect()] == ["id/c"]


def test_each_silence_gives_one_alert_and_one_all_clear(spark, tmp_path):
    minutes = {"a": [[0, 30], [40], [300], [360, 361]], "b": [[0, 200], [210], [220], []], "c": [[5], [], [], []]}
    for batch in range(4):
        rows = [(None, None, source, 0, m, dt.datetime(2024, 6, 1) + dt.timedelta(minutes=m), 0)
                for source, sent in minutes.items() for m in sent[batch]]
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_messages.parquet")
    out = run_folder(spark, "silence")
    for _ in range(2):
        found = silent_source_alerts(spark, str(tmp_path), out_dir=out, maxFilesPerTrigger="1").collect()
        start = dt.datetime(2024, 6, 1)
        assert {(r["topic"], (r["silent_since"] - start).seconds // 60, r["resumed_at"] and (r["resumed_at"] - start).seconds // 60)
                for r in found} == {("a", 40, 300), ("b", 0, 200), ("b", 220, None), ("c", 5, None)}
        # The second batch holds an older message, which ends a false alarm about a.
        notices = spark.read.parquet(f"{out}/notices").groupBy("topic", "silent_since", "kind").count()
        assert notices.where("count > 1").count() == 0
        assert [notices.where(f"kind = '{kind}'").count() for kind in ("alert", "all-clear")] == [5, 3]


def test_ingest_rerun_on_checkpoint_adds_no_rows(spark, sf001):
    out = run_folder(spark, "ingest-rerun")
    first = rs.ingest_registrations(spark, sf001, out_dir=out)
    n = first.count()
    raw_before = spark.read.parquet(f"{out}/created_users").count()
    rs.start_ingest(rs.message_stream(spark, sf001), f"{out}/created_users", f"{out}/_checkpoint",
                    clock=F.col("timestamp"))
    assert spark.read.parquet(f"{out}/created_users").count() == raw_before == n


def test_stateful_streams_restart_without_changes(spark, sf001):
    for job in (es.user_sessions_stream, es.realtime_kpis, rs.realtime_signups_per_window,
                rs.dedup_registrations_stream):
        out = run_folder(spark, f"restart-{job.__name__}")
        first = job(spark, sf001, out_dir=out)
        rows = first.count()
        snapshot = first.collect()
        again = job(spark, sf001, out_dir=out)
        assert again.count() == rows, job.__name__
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snapshot)), job.__name__


def test_event_stream_equals_event_table_where_ids_are_reused(spark, data_root):
    odd = f"{data_root}/odd"
    same = ["event_id", "user_id", "event_type", "timestamp", "event_day"]
    streamed, table = es.ingest_user_events_stream(spark, odd), activity.load_user_events(spark, odd)
    assert streamed.count() == table.count()
    assert streamed.select(same).exceptAll(table.select(same)).count() == 0
