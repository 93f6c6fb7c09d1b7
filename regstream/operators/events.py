"""Activity events: the documented event table and sessions.

Activity is skewed (one load-test account makes about a tenth of all rows), so
no operator here puts all of one user's events into a single task: per-user
work is first reduced per (user, time bucket) and only the small partial
results are combined per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstream.functions import timefmt

SESSION_GAP_SECONDS = 30 * 60


def shape_events(raw: DataFrame) -> DataFrame:
    """Normalise raw events row by row: trimmed lower-case type and the UTC event day."""
    return raw.select(
        "event_id", "user_id",
        F.lower(F.trim("event_type")).alias("event_type"),
        "event_data", "timestamp", "created_at",
        timefmt.utc_day(timefmt.millis_to_ts(F.col("timestamp"))).alias("event_day"),
    )


def load_user_events(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The documented event table: one row per ``event_id``, last delivery winning.

    Among rows with the same event_id the one with the latest ``created_at``
    wins (exact repeats are identical).  With ``existing`` the new rows are
    upserted into an earlier version of the table.
    """
    shaped = shape_events(raw)
    if existing is not None:
        shaped = existing.select(*shaped.columns).unionByName(shaped)
    return latest_events(shaped)


def latest_events(shaped: DataFrame) -> DataFrame:
    """The winning delivery of every event."""
    entries = F.sort_array(F.map_entries("event_data")).alias("event_data")
    # The event day follows from the timestamp, so it isn't shuffled.
    sent = [entries if c == "event_data" else c for c in shaped.columns if c != "event_day"]
    return (latest_delivery(shaped.select(*sent), "event_data")
            .withColumn("event_data", map_of_sorted(F.col("event_data")))
            .withColumn("event_day", timefmt.utc_day(timefmt.millis_to_ts(F.col("timestamp"))))
            .select(*shaped.columns))


def map_of_sorted(entries: Column) -> Column:
    """The map with these sorted entries; a key that was stored twice keeps its last one."""
    return F.map_from_entries(F.filter(
        entries, lambda e, i: ~F.coalesce(F.get(entries, i + 1)["key"] == e["key"], F.lit(False))))


# Latest delivery first; copies written at the same instant with different content are
# ranked by event time, user, type and then sorted payload entries, so reruns agree.
EVENT_VERSION = ["created_at", "timestamp", "user_id", "event_type"]


def latest_delivery(rows: DataFrame, *payload: str) -> DataFrame:
    """One row per ``event_id``: the greatest by ``EVENT_VERSION`` and then by the ``payload`` columns.

    The row is its own sort key, so that a payload crosses the shuffle once.
    """
    order = [*EVENT_VERSION, *payload]
    others = [c for c in rows.columns if c not in ("event_id", *order)]
    return (rows.groupBy("event_id").agg(F.max(F.struct(*order, *others)).alias("_row"))
            .select("event_id", "_row.*"))


def event_rows(raw: DataFrame, **payload: Column) -> DataFrame:
    """Event-table rows narrowed to what a job reads, without building the whole table.

    Returns ``event_id, user_id, event_type, timestamp, created_at, event_day``
    plus one column per ``payload`` expression (for example
    ``page=try_element_at(col('event_data'), lit('page'))``), computed before
    the upsert.  The winning delivery is that of ``load_user_events``.  Deliveries that
    differ in their payload alone are told apart only if a ``payload`` is asked for;
    otherwise the payload isn't even read.
    """
    entries = {"_payload": F.sort_array(F.map_entries("event_data"))} if payload else {}
    shaped = raw.select(
        "event_id", "user_id", F.lower(F.trim("event_type")).alias("event_type"), "timestamp", "created_at",
        *[expr.alias(name) for name, expr in {**entries, **payload}.items()])
    columns = [c for c in shaped.columns if c != "_payload"]
    return latest_delivery(shaped, *entries).select(
        *columns, timefmt.utc_day(timefmt.millis_to_ts(F.col("timestamp"))).alias("event_day"))


def timed_user_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, with ``ts`` as a timestamp."""
    return (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("ts", timefmt.millis_to_ts(F.col("timestamp"))))


def slot_of(ts: Column, gap_seconds: int = SESSION_GAP_SECONDS) -> Column:
    """Number of the time slot, as long as the session gap, that a timestamp lies in."""
    return F.floor(F.unix_micros(ts) / (gap_seconds * 1_000_000))


def session_slots(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's active slots with the number of the session that they belong to.

    Events within one slot always share a session, so jobs that follow events
    through sessions join them on (user, slot): a heavy user is spread over as
    many keys as they have slots.  Returns ``user_id, slot, session`` and the
    slot's ``first_us``, ``last_us`` and event count ``n``.
    """
    us = F.unix_micros("ts")
    slots = (timed.groupBy("user_id", slot_of(F.col("ts"), gap_seconds).alias("slot"))
             .agg(F.min(us).alias("first_us"), F.max(us).alias("last_us"), F.count("*").alias("n")))
    w = Window.partitionBy("user_id").orderBy("slot")
    apart = F.col("first_us") - F.lag("last_us").over(w) > gap_seconds * 1_000_000
    return (slots.withColumn("_new", F.coalesce(apart.cast("int"), F.lit(1)))
            .withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: a new one starts when an event comes more than the gap after the last.

    Returns ``user_id, session_start, session_end, event_count`` where the end
    is the last event plus the gap.  Events are aggregated per slot before the
    shuffle; only a user's active slots, not their events, are sorted in one task.
    """
    gap_us = gap_seconds * 1_000_000
    merged = (session_slots(timed_user_events(events), gap_seconds)
              .groupBy("user_id", "session")
              .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                   F.sum("n").alias("event_count")))
    return merged.select(
        "user_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end"),
        F.col("event_count").cast("bigint").alias("event_count"),
    )


def session_stats(sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: sessions, events, total and mean session length, largest session."""
    length = (timefmt.seconds_between(F.col("session_end"), F.col("session_start"))
              - F.lit(float(gap_seconds)))
    return (sessions.withColumn("_len", length)
            .groupBy("user_id")
            .agg(F.count("*").alias("sessions"), F.sum("event_count").alias("events"),
                 F.sum("_len").alias("total_seconds"), F.avg("_len").alias("avg_seconds"),
                 F.max("event_count").alias("max_events")))


def activity_trend(events: DataFrame, ts: str, unit: str = "day", dims: list[str] | None = None) -> DataFrame:
    """Counts per time bucket and dimensions, with the change from the previous bucket.

    ``unit`` is any ``date_trunc`` unit.  The previous bucket is the calendar
    bucket just before (not the previous non-empty one), found by a join on the
    shifted bucket, so no window spans a whole dimension value.
    """
    dims = list(dims or [])
    counts = (events.groupBy(F.date_trunc(unit, F.col(ts)).alias("bucket"), *dims)
              .agg(F.count("*").alias("events")))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    prev = counts.select((F.col("bucket") + step).alias("bucket"), *dims,
                         F.col("events").alias("_prev"))
    return (counts.join(prev, ["bucket", *dims], "left")
            .withColumn("change", F.col("events") - F.col("_prev")).drop("_prev"))


def dedup_events(events: DataFrame, key: str = "event_id", order: str = "created_at") -> DataFrame:
    """Duplicate report per row: how many rows share its key and whether it is the first by ``order``.

    Adds ``copies`` and ``is_first``; keeping ``is_first`` rows removes the
    duplicates.  For streams use ``dropDuplicatesWithinWatermark`` instead.
    """
    w = Window.partitionBy(key)
    first = Window.partitionBy(key).orderBy(order)
    return (events.withColumn("copies", F.count("*").over(w))
            .withColumn("is_first", F.row_number().over(first) == 1))
