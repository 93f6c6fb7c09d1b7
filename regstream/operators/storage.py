"""Table semantics on plain Parquet: keyed upserts, time-to-live, versions.

The stored registration table is an append-only log of writes.  "Last write
wins" and "rows expire a day after their write" are applied on read
(``upsert_by_key``, ``expire_by_ttl``) and made permanent by maintenance jobs
that write a new table folder (``purge_expired``, ``compact``, ``merge``).
A stream's file sink owns its folder through its ``_spark_metadata`` log, so
maintenance never rewrites in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regstream.schemas import DAY_PARTS, MESSAGE_KEY, STORED_COLUMNS, STORED_USERS
from regstream.session import path_exists


def upsert_by_key(df: DataFrame, key: list[str] = MESSAGE_KEY,
                  version: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (default ``created_at``).

    ``version`` lists the ordering columns, the first one most significant.
    Rows equal in key and in every version column must be identical (exact
    copies), which makes the choice deterministic.

    One ``max_by`` aggregate with a single shuffle.  Its map-side partial
    aggregation keeps one row per key per task, so redelivered and rewritten
    rows never travel, and a message re-sent so often that its copies make a
    third of the table still reaches its reducer as one row per task instead
    of all its copies.
    """
    version = version or ["created_at"]
    cols = [c for c in df.columns if c not in key]
    order = F.struct(*[F.col(v) for v in version])
    latest = (df.groupBy(*key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")))
    return latest.select(*key, "_row.*").select(*df.columns)


def expire_by_ttl(df: DataFrame, as_of: dt.datetime, ttl_seconds: int = 86_400,
                  ts: str = "created_at", hide_future: bool = False) -> DataFrame:
    """Keep rows whose lifetime has not ended at ``as_of``: ``ts + ttl > as_of``.

    A row exactly ``ttl`` old is gone.  With ``hide_future`` rows written after
    ``as_of`` are hidden too, as a reader at that instant would see the table.
    """
    alive = (F.col(ts) + F.make_dt_interval(secs=F.lit(ttl_seconds))) > F.lit(as_of)
    if hide_future:
        alive = alive & (F.col(ts) <= F.lit(as_of))
    return df.where(alive)


def latest_rows_where(stored: DataFrame, predicate: Column, start: Column, key: list[str] = MESSAGE_KEY,
                      version: str = "created_at") -> DataFrame:
    """Rows matching ``predicate`` that are the latest write of their key.

    Equivalent to ``upsert_by_key(stored).where(predicate)``, but full rows are read only
    where the predicate holds (a day partition, a time range).  No matching row is older
    than ``start``, so none is replaced by an older write either: of the rest of the table
    only keys and versions from ``start`` onward are read.
    """
    since = stored.where(F.col(version) >= start)
    latest = since.groupBy(*key).agg(F.max(version).alias("_latest"))
    # Exact copies collapse map-side before the join, so a hot message's copies
    # do not all meet in one join task.
    cand = since.where(predicate).distinct()
    joined = cand.join(latest, on=key, how="inner").where(F.col(version) >= F.col("_latest"))
    return joined.drop("_latest").select(*stored.columns)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] = DAY_PARTS,
                      sort_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a table folder partitioned by ``partition_by``.

    With ``sort_by``, rows are range-partitioned by the partition columns and the
    sort key and sorted within tasks, so each day's files hold rows in sort
    order; a day read in that order needs no global sort and Parquet min/max
    statistics on the sort key prune row groups.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*[F.col(c) for c in partition_by + sort_by]) \
                 .sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def append_missing(rows: DataFrame, path: str, partition_by: list[str] | None = None,
                   key: list[str] = MESSAGE_KEY) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet, so a rerun adds nothing."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        there = spark.read.schema(StructType([rows.schema[k] for k in key])).parquet(path)
        # The few new rows decide which keys of the table matter.
        rows = rows.join(there, key, "left_anti")
    rows.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored registration table folder with its fixed schema."""
    return spark.read.schema(STORED_USERS).parquet(path).select(*STORED_COLUMNS)


def purge_expired(stored: DataFrame, out_path: str, as_of: dt.datetime,
                  ttl_seconds: int = 86_400) -> None:
    """Write the rows still alive at ``as_of`` to a new table folder.

    Every row is kept as stored (repeats and older versions included); rows
    written after ``as_of`` survive.  The source is left unchanged.
    """
    survivors = expire_by_ttl(stored, as_of, ttl_seconds)
    write_partitioned(survivors, out_path)


def compact(stored: DataFrame, out_path: str) -> None:
    """Write one row per message, ordered by write time within each day."""
    write_partitioned(upsert_by_key(stored), out_path, sort_by=["created_at"])


def merge(current: DataFrame, new_rows: DataFrame, out_path: str,
          key: list[str] = MESSAGE_KEY) -> None:
    """Upsert ``new_rows`` into ``current`` by key, last write winning, into a new folder.

    The previous table stays readable until the new folder is complete (Spark
    writes ``_SUCCESS`` last); merging the same rows again changes nothing.
    The merged rows are range-partitioned by day and write time before the
    write, so each task writes about one file instead of one per day.
    """
    combined = current.select(*STORED_COLUMNS).unionByName(new_rows.select(*STORED_COLUMNS))
    write_partitioned(upsert_by_key(combined, key), out_path, sort_by=["created_at"])


def ensure_table(spark: SparkSession, name: str, path: str, schema=STORED_USERS,
                 partition_by: list[str] = DAY_PARTS, database: str | None = None,
                 database_location: str | None = None) -> str:
    """Create the namespace and a day-partitioned external table if absent; return its name.

    The namespace folder goes to ``database_location`` when given (otherwise
    the session's warehouse folder); the table's data lives at ``path``.
    """
    if database:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        name = f"`{database}`.`{name}`"
    else:
        name = f"`{name}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    return name


def create_table_as(df: DataFrame, name: str, path: str, replace: bool = False) -> DataFrame:
    """Save a query result as a named table with no row limit and return the table.

    Fails if the table exists unless ``replace`` is asked.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def scan_live_table(spark: SparkSession, path: str, as_of: dt.datetime | None = None,
                    ttl_seconds: int = 86_400, view: str | None = None) -> DataFrame:
    """The stored table as queries should see it: latest row per message, still alive.

    With ``as_of`` rows whose lifetime has ended (or that were written later)
    are hidden; ``view`` registers the result for SQL.
    """
    live = upsert_by_key(read_stored(spark, path))
    if as_of is not None:
        live = expire_by_ttl(live, as_of, ttl_seconds, hide_future=True)
    if view:
        live.createOrReplaceTempView(view)
    return live


def read_day(stored: DataFrame, year: str, month: str, day: str, n: int | None = None,
             latest_first: bool = False) -> DataFrame:
    """One day partition in write-time order, optionally only its first (or latest) ``n`` rows.

    The day predicate is on the partition columns, so a day-partitioned table
    reads only that day's folder.
    """
    rows = stored.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    order = [F.col("created_at"), F.col("partition"), F.col("offset")]
    if latest_first:
        order = [c.desc() for c in order]
    rows = rows.orderBy(*order)
    return rows.limit(n) if n is not None else rows
