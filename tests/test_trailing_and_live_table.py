"""The daily roll-up and the live table follow their streams, whatever the batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regstream.operators.events import load_user_events
from regstream.plans import activity
from regstream.plans.stored import stored
from regstream.schemas import MESSAGE_ENVELOPE, RAW_EVENTS, STORED_USERS
from regstream.session import run_folder
from regstream.streaming.live import LiveTable, maintain_live_table_stream
from regstream.streaming.trailing import active_users_trailing


def exact_trailing(events) -> dict:
    """Brute force: distinct users of each span, counted from sets."""
    rows = [(r["event_day"], r["event_type"], r["user_id"]) for r in events.where("timestamp IS NOT NULL").collect()]
    found = {}
    for kind in {r[1] for r in rows} | {None}:
        of_kind = [(day, user) for day, k, user in rows if kind is None or k == kind]
        users = {}
        for day, user in of_kind:
            users.setdefault(day, []).append(user)
        for day in users:
            spans = [{u for d in users for u in users[d] if u is not None and 0 <= (day - d).days < n} for n in (1, 7, 30)]
            found[day, kind] = (len(users[day]), *map(len, spans))
    return found


def test_trailing_users_are_close_to_exact_counts(spark, sf001):
    exact = exact_trailing(activity.event_table(spark, sf001))
    got = {(r["day"], r["event_type"]): tuple(r)[2:] for r in active_users_trailing(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] for k in exact)
    for column in (1, 2, 3):
        off = sorted(abs(got[k][column] - exact[k][column]) / max(exact[k][column], 1) for k in exact)
        assert off[int(len(off) * 0.95)] <= 0.05 and off[-1] <= 0.1


def test_later_deliveries_correct_the_days_that_they_touch(spark, tmp_path):
    def event(id_: str, user: int | None, day: int, delivered: int, kind: str = "click") -> tuple:
        at = dt.datetime(2024, 6, day, 12, tzinfo=dt.timezone.utc)
        return id_, user, kind, {"page": "/"}, int(at.timestamp() * 1000), dt.datetime(2024, 7, delivered)

    batches = [[event("a", 1, 1, 1), event("b", 2, 1, 1), event("c", 3, 9, 1), event("d", None, 20, 1)],
               [event("b", 4, 9, 2), event("d", 5, 20, 2, " Login")],  # b moves to another day and user
               [event("a", 1, 2, 3)]]  # leaves 1 June without events
    for rows in batches:
        spark.createDataFrame(rows, RAW_EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_events.parquet")
    exact = exact_trailing(load_user_events(activity.raw_events(spark, str(tmp_path))))
    out = run_folder(spark, "trailing")
    for _ in range(2):  # the second run has no new input
        got = active_users_trailing(spark, str(tmp_path), out_dir=out, maxFilesPerTrigger="1").collect()
        assert {(r["day"], r["event_type"]): tuple(r)[2:] for r in got} == exact
    # The last batch counted two days anew, of four.
    assert spark.read.parquet(f"{out}/rolled/days").groupBy("batch").count().orderBy(F.desc("batch")).first()["count"] == 2


def test_live_table_follows_writes_in_any_number_of_batches(spark, sf001, tmp_path):
    topic = spark.read.schema(MESSAGE_ENVELOPE).parquet(f"{sf001}/user_messages.parquet")
    days = ["2024-06-01", "2024-06-09", "2024-06-09 12:00:00", "2024-06-21", "2024-08-01"]
    for start, end in zip(days, days[1:]):
        part = topic.where(F.col("timestamp").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_messages.parquet")
    stored(spark, sf001).write.parquet(f"{tmp_path}/created_users.parquet")
    whole = sorted(map(tuple, maintain_live_table_stream(spark, sf001).collect()))
    out = run_folder(spark, "live")
    for _ in range(2):
        parts = maintain_live_table_stream(spark, str(tmp_path), out_dir=out, maxFilesPerTrigger="1")
        assert sorted(map(tuple, parts.collect())) == whole
    table = LiveTable(spark, out)
    assert table.read().count() == whole[-1][-1]


def test_live_rows_and_lookups_equal_the_stored_log(spark, sf001):
    as_of = dt.datetime(2024, 5, 20, 9, tzinfo=dt.timezone.utc)
    rows, table = stored(spark, sf001), LiveTable(spark, run_folder(spark, "live"))
    split = F.lit(dt.datetime(2024, 5, 19, 20, tzinfo=dt.timezone.utc))
    table.write(rows.where(F.col("created_at") < split), 0)
    table.write(rows.where((F.col("created_at") >= split) & (F.col("created_at") <= F.lit(as_of))), 1)
    clock = rows.where(F.col("created_at") <= F.lit(as_of)).agg(F.unix_micros(F.max("created_at"))).first()[0]
    clock = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=clock)
    upto = rows.where(F.col("created_at") <= F.lit(as_of)).groupBy("topic", "partition", "offset").agg(F.max("created_at").alias("at"))
    alive = upto.where(F.col("at") > F.lit(clock - dt.timedelta(days=1)))
    live = table.read()
    assert live.count() == alive.count() > 0
    assert live.select("topic", "partition", "offset", "created_at").exceptAll(alive).count() == 0
    start, end = clock - dt.timedelta(hours=14), clock - dt.timedelta(hours=2)
    some = live.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    assert sorted(map(str, table.read(start, end).collect())) == sorted(map(str, some.collect()))


def test_expiry_at_exactly_the_lifetime_and_messages_without_identity(spark):
    def row(offset: int | None, day: int, hour: int) -> tuple:
        return (*[None] * 10, dt.datetime(2024, 6, day, hour), "2024", "06", f"{day:02d}", "t", None, offset)

    table = LiveTable(spark, run_folder(spark, "live"))
    table.write(spark.createDataFrame([row(1, 1, 0), row(1, 1, 0), row(None, 1, 5)], STORED_USERS), 0)
    table.write(spark.createDataFrame([row(1, 2, 0), row(None, 2, 4)], STORED_USERS), 1)
    table.write(spark.createDataFrame([], STORED_USERS), 2)
    changes = [tuple(r)[1:] for r in table.changes().orderBy("day").collect()]
    assert changes == [(2, 0, 0, 2), (1, 1, 1, 2)]
    assert table.read().count() == 2
