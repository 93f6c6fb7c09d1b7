"""Jobs over the stored registration table (``created_users``)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from regstream.functions import text
from regstream.operators import registrations as reg
from regstream.operators import storage
from regstream.operators.ordering import positions
from regstream.plans.messages import topic_messages
from regstream.schemas import MESSAGE_KEY, STORED_COLUMNS
from regstream.session import run_folder, use_utc
from regstream.sources.tables import read_table

UTC = dt.timezone.utc
TTL_SECONDS = 86_400


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "created_users").select(*STORED_COLUMNS)


def upsert_stored_users(spark: SparkSession, data_dir: str, after: Column | None = None) -> DataFrame:
    """The stored log collapsed to one row per message identity, the last write winning.

    With ``after`` only messages whose last write is later are returned, and older writes aren't shuffled.
    """
    use_utc(spark)
    writes = stored(spark, data_dir)
    return storage.upsert_by_key(writes if after is None else writes.where(F.col("created_at") > after))


def scan_live_users(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = dt.datetime(2024, 5, 31, tzinfo=UTC),
                    ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The table as analytics sees it at ``as_of``: latest row per message, still alive.

    A later write of a message replaces the earlier one and restarts its lifetime.
    """
    use_utc(spark)
    # Expired writes replace no live one, so they are left out before the shuffle.
    latest = upsert_stored_users(spark, data_dir, after=F.lit(as_of) - F.make_dt_interval(secs=F.lit(ttl_seconds)))
    return storage.expire_by_ttl(latest, as_of, ttl_seconds, hide_future=True)


def purge_expired_rows(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = dt.datetime(2024, 5, 25, 12, tzinfo=UTC),
                       ttl_seconds: int = TTL_SECONDS, out_path: str | None = None) -> DataFrame:
    """Maintenance: rewrite the table without rows whose lifetime ended at ``as_of``."""
    use_utc(spark)
    out_path = out_path or run_folder(spark, "purged")
    storage.purge_expired(stored(spark, data_dir), out_path, as_of, ttl_seconds)
    return storage.read_stored(spark, out_path)


def compact_stored_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the table with one row per message, ordered by write time within each day."""
    use_utc(spark)
    out_path = out_path or run_folder(spark, "compacted")
    storage.compact(stored(spark, data_dir), out_path)
    return storage.read_stored(spark, out_path)


def merge_messages_into_stored(spark: SparkSession, data_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Upsert newly parsed messages into the stored table by message identity.

    The new rows come from the ingest chain with the send time as clock; the
    merged table is written to a new folder, so the current one stays readable
    until the new one is complete.
    """
    use_utc(spark)
    out_path = out_path or run_folder(spark, "merged")
    new_rows = reg.to_stored_rows(topic_messages(spark, data_dir), clock=F.col("timestamp"))
    storage.merge(stored(spark, data_dir), new_rows, out_path)
    return storage.read_stored(spark, out_path)


def _day_predicate(year: str, month: str, day: str) -> Column:
    return (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)


def _rows_of_day(spark: SparkSession, data_dir: str, year: str, month: str, day: str) -> DataFrame:
    start = F.try_to_timestamp(F.lit(f"{year}-{month}-{day}"), F.lit("yyyy-MM-dd"))
    return storage.latest_rows_where(stored(spark, data_dir), _day_predicate(year, month, day), start)


def read_day_partition(spark: SparkSession, data_dir: str, year: str = "2024", month: str = "05",
                       day: str = "20") -> DataFrame:
    """One day's registrations in write-time order with their position.

    Only the day's partition is read in full; later days contribute just their keys
    and write times, to drop rows rewritten later, and earlier days nothing.  Positions are
    computed by a distributed positional index, not a window over the day.
    """
    use_utc(spark)
    rows = _rows_of_day(spark, data_dir, year, month, day)
    numbered = positions(rows, ["created_at", "partition", "offset"])
    return numbered.select("position", "created_at", "topic", "partition", "offset", "first_name",
                           "last_name", "gender", "email", "registered_date")


def latest_in_day(spark: SparkSession, data_dir: str, year: str = "2024", month: str = "05",
                  day: str = "20", n: int = 20) -> DataFrame:
    """The latest ``n`` registrations written on a day (a top-n read of one partition)."""
    use_utc(spark)
    rows = _rows_of_day(spark, data_dir, year, month, day)
    order = [F.desc("created_at"), F.desc("partition"), F.desc("offset")]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "created_at", "partition", "offset", "username", "email")


def lookup_by_created_at(spark: SparkSession, data_dir: str,
                         start: dt.datetime = dt.datetime(2024, 5, 12, 10, tzinfo=UTC),
                         end: dt.datetime = dt.datetime(2024, 5, 13, 2, tzinfo=UTC)) -> DataFrame:
    """Registrations written in [start, end), found without naming the day partition.

    The day parts covering the range are added as a predicate, so a
    day-partitioned store prunes to those days before the time filter.
    """
    use_utc(spark)
    days = []
    d = start.date()
    while d <= (end - dt.timedelta(microseconds=1)).date():
        days.append((f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"))
        d += dt.timedelta(days=1)
    day_pred = F.lit(False)
    for y, m, dd in days:
        day_pred = day_pred | _day_predicate(y, m, dd)
    pred = day_pred & (F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))
    return storage.latest_rows_where(stored(spark, data_dir), pred, F.lit(start))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users by normalised gender and city, with each group's share."""
    use_utc(spark)
    users = upsert_stored_users(spark, data_dir).where(F.col("username").isNotNull())
    counts = users.groupBy(text.norm_gender(F.col("gender")).alias("gender"),
                           text.city_of(F.col("address")).alias("city")) \
                  .agg(F.count("*").alias("users"))
    total = counts.select(F.sum("users")).scalar()
    return counts.withColumn("share", F.col("users") / total)


def daily_registrations(stored_rows: DataFrame) -> DataFrame:
    """Per stored day: rows and rows with an email."""
    return (stored_rows.groupBy("year", "month", "day")
            .agg(F.count("*").alias("users"), F.count("email").alias("with_email")))


def create_table_as(spark: SparkSession, data_dir: str, name: str | None = None,
                    replace: bool = False) -> DataFrame:
    """Save the daily registration counts as a new named table, without row limit, and read it."""
    use_utc(spark)
    name = name or f"daily_registrations_{uuid.uuid4().hex[:8]}"
    result = daily_registrations(upsert_stored_users(spark, data_dir))
    return storage.create_table_as(result, name, run_folder(spark, name), replace=replace)


def _row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that tell whole rows apart, so that none has to be shuffled."""
    values = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_map = isinstance(f.dataType, MapType)
        # A hash passes over nulls, so where they are is hashed as well.
        values += [c.isNull(), F.to_json(F.sort_array(F.map_entries(c))) if is_map else c]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest{seed}") for seed in range(2)]


def _table_counts(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    distinct_rows = df.select(*_row_digest(df)).distinct().select(F.count("*").alias("d"))
    # count(DISTINCT a, b, ...) skips rows where any key column is null.
    counts = df.agg(F.count("*").alias("rows"),
                    F.count_distinct(*[F.col(k) for k in key]).alias("distinct_keys"))
    return counts.select(F.lit(name).alias("table_name"), "rows", "distinct_keys",
                         (F.col("rows") - distinct_rows.scalar()).alias("repeated_rows"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and repeated rows per stored table, to spot loss or duplication."""
    use_utc(spark)
    parts = [
        _table_counts("created_users", stored(spark, data_dir), MESSAGE_KEY),
        _table_counts("user_events", read_table(spark, data_dir, "user_events"), ["event_id"]),
        _table_counts("user_messages", read_table(spark, data_dir, "user_messages"), MESSAGE_KEY),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
