"""Two-phase sessionisation against a brute-force walk over each user's sorted events."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regstream.operators.events import sessionize
from regstream.plans.activity import event_table, page_transitions
from regstream.schemas import RAW_EVENTS

GAP_MS = 30 * 60 * 1000


def brute_force(events):
    out = []
    by_user = {}
    for user, ms in events:
        if user is not None and ms is not None:
            by_user.setdefault(user, []).append(ms)
    for user, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last > GAP_MS:
                out.append((user, start, last + GAP_MS, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((user, start, last + GAP_MS, n))
    return sorted(out)


def run(spark, events):
    df = spark.createDataFrame([(u, ms) for u, ms in events], "user_id long, timestamp long")
    rows = sessionize(df).collect()
    epoch = dt.datetime(1970, 1, 1)

    def ms(ts):
        return round((ts - epoch).total_seconds() * 1000)

    return sorted((r["user_id"], ms(r["session_start"]), ms(r["session_end"]), r["event_count"]) for r in rows)


def test_sessions_across_hour_buckets_and_exact_gaps(spark):
    base = 1_717_200_000_000
    # User 1: an event every 20 minutes for ten hours (one long session over many buckets).
    events = [(1, base + i * 20 * 60 * 1000) for i in range(31)]
    # User 2: exactly one gap apart (same session), then one millisecond more (new session).
    events += [(2, base), (2, base + GAP_MS), (2, base + 2 * GAP_MS + 1)]
    # Made-up rows without a user or a time, and a repeated instant.
    events += [(None, base), (3, None), (4, base), (4, base)]
    assert run(spark, events) == brute_force(events)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 12 * 3600 * 1000)), min_size=1, max_size=40))
def test_sessions_match_brute_force(spark, events):
    events = [(u, 1_717_200_000_000 + ms) for u, ms in events]
    assert run(spark, events) == brute_force(events)


def test_salted_first_event_after_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from regstream.plans.activity import _first_at_or_after

    # User 1 makes most events; users 2 and 3 few; user 4 has no event after its start.
    rows = [(1, t) for t in range(0, 30_000, 7)] + [(2, 5), (2, 50), (3, 100), (4, 1)]
    events = spark.createDataFrame(rows, "user_id long, s long").withColumn("ts", F.timestamp_seconds("s"))
    starts = spark.createDataFrame([(1, 10_000), (2, 6), (3, 100), (4, 2)], "user_id long, s long") \
        .select("user_id", F.timestamp_seconds("s").alias("t1"))
    got = {r["user_id"]: r["t2"] for r in _first_at_or_after(events, starts, "t1", "t2").collect()}
    expect = {}
    for u, t in rows:
        since = {1: 10_000, 2: 6, 3: 100, 4: 2}[u]
        if t >= since:
            expect[u] = min(expect.get(u, t), t)
    assert {u: int(v.timestamp()) for u, v in got.items()} == expect


def test_page_moves_follow_the_winning_deliveries_and_shuffle_views_once(spark, tmp_path):
    minute, day = 60_000, dt.datetime(2024, 6, 1)

    def event(id_: str, minutes: int | None, page: str | None, user: int | None = 1, kind: str | None = " Page_View", **more: str) -> tuple:
        return id_, user, kind, more | {"page": page} if page else None, minutes and 1_717_200_000_000 + minutes * minute, day

    rows = [event("a", 1, "/"), event("b", 2, "/x"), event("b", 2, "/x"), event("c", 2, "/x"),
            # Deliveries that differ in their payload alone: the greater entries win, by device before page.
            event("d", 3, "/z", device="ios"), event("d", 3, "/y", device="web"),
            # Other events have no page to show, but keep the session open until the next view.
            event("e", 30, "/no", kind="click"), event("f", 55, "/x"), event("g", 90, "/late"),
            event("h", 5, None), event("i", 5, "/no", user=None), event("j", None, "/no"), event("k", 5, "/no", kind=None)]
    spark.createDataFrame(rows, RAW_EVENTS).write.parquet(f"{tmp_path}/user_events.parquet")
    moves = page_transitions(spark, str(tmp_path))
    found = {tuple(r) for r in moves.collect()}
    assert found == {(None, "/", 1, 1), ("/", "/x", 1, 1), ("/x", "/x", 1, 1), ("/x", "/y", 1, 1), ("/y", "/x", 1, 1), ("/x", None, 1, 1),
                     (None, "/late", 1, 1), ("/late", None, 1, 1)}
    final, _, _ = moves._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")
    assert final.count("Scan ExistingRDD") == 2  # once for the views, once for the sessions


def test_payload_of_one_type_is_that_of_the_event_table(spark, sf0001):
    whole = event_table(spark, sf0001, "page")
    views = event_table(spark, sf0001, "page", of_type="page_view")
    expected = whole.withColumn("page", F.when(F.col("event_type") == "page_view", F.col("page")))
    assert views.count() == whole.count()
    assert views.exceptAll(expected.select(views.columns)).count() == 0
