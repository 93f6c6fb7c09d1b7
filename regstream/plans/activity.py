"""Jobs over activity events (``user_events``): the event table, sessions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.functions import text, timefmt
from regstream.operators import events as ev
from regstream.operators import sketches
from regstream.operators.storage import write_partitioned
from regstream.schemas import USER_EVENTS_TABLE
from regstream.session import run_folder, shared_root, use_utc
from regstream.sources.tables import read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def event_table(spark: SparkSession, data_dir: str, *payload_keys: str, of_type: str | None = None) -> DataFrame:
    """Event-table rows computed from the raw events, with only the payload entries asked for.

    Each key in ``payload_keys`` becomes a column of that name holding the
    entry of ``event_data`` (null when absent); the map itself is not carried.
    With ``of_type`` only events of that type have entries, and no other payload is shuffled.
    """
    raw = raw_events(spark, data_dir)
    if of_type is not None:
        # Deliveries are told apart by type before payload, so the winner's entries stay the same.
        raw = raw.withColumn("event_data", F.when(F.lower(F.trim("event_type")) == of_type, F.col("event_data")))
    entries = {k: F.try_element_at(F.col("event_data"), F.lit(k)) for k in payload_keys}
    return ev.event_rows(raw, **entries)


def load_user_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Shape raw events into the event table and write it partitioned by event day.

    Rerunning on the same folder upserts: the previous version is merged with
    the new rows by event_id and written as the next version.
    """
    use_utc(spark)
    base = out_path or run_folder(spark, "user_events")
    previous, highest = _versions(spark, base)
    existing = spark.read.schema(USER_EVENTS_TABLE).parquet(previous) if previous else None
    table = ev.load_user_events(raw_events(spark, data_dir), existing=existing)
    # A failed earlier write may have left an incomplete folder: never reuse its number.
    target = f"{base}/v{highest + 1:06d}"
    # Clustered by day, user and time: about one file per task, and per-user
    # reads of a day prune row groups by their min/max statistics.
    write_partitioned(table, target, ["event_day"], sort_by=["user_id", "timestamp"])
    return spark.read.schema(table.schema).parquet(target).select(*table.columns)


def _versions(spark: SparkSession, base: str) -> tuple[str | None, int]:
    """Newest complete version folder of a versioned table (or None) and the highest number used.

    A version is complete once Spark has written its ``_SUCCESS`` marker.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None, 0
    names = [st.getPath().getName() for st in fs.listStatus(path)
             if st.isDirectory() and st.getPath().getName().startswith("v")]
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{n}/_SUCCESS"))]
    highest = max((int(n[1:]) for n in names if n[1:].isdigit()), default=0)
    return (f"{base}/{max(done)}" if done else None), highest


def user_sessions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The user session table: sessions split by 30 minutes of inactivity, written and read back."""
    use_utc(spark)
    sessions = ev.sessionize(event_table(spark, data_dir))
    path = out_path or run_folder(spark, "user_sessions")
    # Clustered by user and start, so one user's sessions sit in few row groups.
    sessions.repartitionByRange("user_id", "session_start") \
            .sortWithinPartitions("user_id", "session_start") \
            .write.mode("errorifexists").parquet(path)
    return spark.read.schema(sessions.schema).parquet(path)


def session_stats_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: session count, events, total and mean session length, largest session."""
    use_utc(spark)
    return ev.session_stats(ev.sessionize(event_table(spark, data_dir)))


def _timed(spark: SparkSession, data_dir: str, *payload_keys: str) -> DataFrame:
    return event_table(spark, data_dir, *payload_keys).where(F.col("timestamp").isNotNull()) \
        .withColumn("ts", timefmt.millis_to_ts(F.col("timestamp")))


def _narrow_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-table rows with a user and a time, narrowed to the columns the funnels use.

    The jobs that use it read it three or more times, so it is computed once
    and checkpointed to the shared folder (four narrow columns), instead of
    deduplicating the raw events again for every branch.
    """
    shared_root(spark)
    return ev.timed_user_events(event_table(spark, data_dir)) \
        .select("user_id", "event_type", "ts", "event_day").checkpoint()


def activity_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and users per type, with the change from the previous calendar day."""
    use_utc(spark)
    daily = (_timed(spark, data_dir)
             .groupBy(F.col("event_day").alias("day"), "event_type")
             .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")))
    prev = daily.select(F.date_add("day", 1).alias("day"), "event_type",
                        F.col("events").alias("_prev"))
    return (daily.join(prev, on=["day", "event_type"], how="left")
            .select("day", "event_type", "events", "users",
                    (F.col("events") - F.col("_prev")).alias("change")))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active users per day, with event and anonymous-event counts."""
    use_utc(spark)
    return (_timed(spark, data_dir).groupBy(F.col("event_day").alias("day"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count("*").alias("events"),
                 F.count_if(F.col("user_id").isNull()).alias("anonymous_events")))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day (HyperLogLog++, about 1% relative error)."""
    use_utc(spark)
    raw = raw_events(spark, data_dir) \
        .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    day = timefmt.utc_day(timefmt.millis_to_ts(F.col("timestamp")))
    return raw.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("users_approx"))


def top_pages_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages per day."""
    use_utc(spark)
    views = (_timed(spark, data_dir, "page")
             .where((F.col("event_type") == "page_view") & F.col("page").isNotNull())
             .groupBy(F.col("event_day").alias("day"), "page")
             .agg(F.count("*").alias("views")))
    w = Window.partitionBy("day").orderBy(F.desc("views"), "page")
    return (views.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("day", "rank", "page", "views"))


def top_search_queries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent search queries, ignoring case and surrounding blanks."""
    use_utc(spark)
    q = F.lower(F.trim(F.col("query")))
    searches = (event_table(spark, data_dir, "query")
                .where((F.col("event_type") == "search"))
                .withColumn("query", q).where(F.col("query").isNotNull() & (F.col("query") != ""))
                .groupBy("query")
                .agg(F.count("*").alias("searches"), F.count_distinct("user_id").alias("searchers")))
    order = [F.desc("searches"), F.asc("query")]
    top = searches.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "query", "searches", "searchers")


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases and revenue per currency from the text amounts in payloads."""
    use_utc(spark)
    buys = (_timed(spark, data_dir, "currency", "amount").where(F.col("event_type") == "purchase")
            .withColumn("currency", text.norm_code(F.col("currency")))
            .withColumn("amount", text.money(F.col("amount"))))
    return (buys.groupBy(F.col("event_day").alias("day"), "currency")
            .agg(F.count("*").alias("purchases"), F.count("amount").alias("valid_amounts"),
                 F.sum("amount").cast("decimal(18,2)").alias("revenue"))
            .withColumn("invalid_amounts", F.col("purchases") - F.col("valid_amounts")))


FUNNEL_SALTS = 32


def _first_at_or_after(events: DataFrame, earlier: DataFrame, since: str, name: str) -> DataFrame:
    """Per user, the first event time at or after the user's ``since`` time (in ``earlier``).

    Salted against hot users: each event gets one of ``FUNNEL_SALTS`` salts
    from its time, the one-row-per-user side is repeated for every salt, and
    the minimum is taken per (user, salt) and then per user.  A user with a
    third of all events is spread over that many tasks.
    """
    salted = events.withColumn("_salt", F.pmod(F.xxhash64("ts"), F.lit(FUNNEL_SALTS)))
    spread = earlier.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(FUNNEL_SALTS - 1))))
    partial = (salted.join(spread, ["user_id", "_salt"]).where(F.col("ts") >= F.col(since))
               .groupBy("user_id", "_salt").agg(F.min("ts").alias("_t")))
    return partial.groupBy("user_id").agg(F.min("_t").alias(name))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching page view, then add to cart, then purchase, in that order.

    Each step joins the step's events with one row per user from the previous
    step (salted, so a heavy user does not land in one task); no user's full
    history is gathered in one place.
    """
    use_utc(spark)
    timed = _narrow_timed(spark, data_dir)
    viewed = (timed.where(F.col("event_type") == "page_view")
              .groupBy("user_id").agg(F.min("ts").alias("t1")))
    carted = _first_at_or_after(timed.where(F.col("event_type") == "add_to_cart"), viewed, "t1", "t2")
    bought = _first_at_or_after(timed.where(F.col("event_type") == "purchase"), carted, "t2", "t3") \
        .select("user_id")
    steps = (viewed.select(F.lit(1).alias("step_no"), F.lit("page_view").alias("step"), "user_id")
             .unionByName(carted.select(F.lit(2).alias("step_no"), F.lit("add_to_cart").alias("step"),
                                        "user_id"))
             .unionByName(bought.select(F.lit(3).alias("step_no"), F.lit("purchase").alias("step"),
                                        "user_id")))
    counts = steps.groupBy("step_no", "step").agg(F.count("*").alias("users"))
    names = spark.createDataFrame([(1, "page_view"), (2, "add_to_cart"), (3, "purchase")],
                                  "step_no int, step string")
    first = viewed.select(F.count("*")).scalar()
    return (names.join(counts, ["step_no", "step"], "left")
            .select(F.col("step_no").cast("int"), "step",
                    F.coalesce("users", F.lit(0)).alias("users"))
            .withColumn("rate", F.try_divide(F.col("users"), first)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to page within sessions, with entries (from null) and exits (to null).

    Views are put in order per (user, slot); only the first and last page of each
    slot are then put in order per session, so no task sorts a heavy user's views.
    """
    use_utc(spark)
    shared_root(spark)
    timed = (ev.timed_user_events(event_table(spark, data_dir, "page", of_type="page_view"))
             .select("event_id", "user_id", "event_type", "ts", "page")
             .withColumn("slot", ev.slot_of(F.col("ts"))).checkpoint())
    in_slot = Window.partitionBy("user_id", "slot").orderBy("ts", "event_id")
    views = (timed.where((F.col("event_type") == "page_view") & F.col("page").isNotNull())
             .select("user_id", "slot", "page", F.lag("page").over(in_slot).alias("page_before"),
                     F.lead("page").over(in_slot).alias("page_after")))
    within = (views.where(F.col("page_after").isNotNull())
              .select("user_id", F.col("page").alias("from_page"), F.col("page_after").alias("to_page")))
    in_session = Window.partitionBy("user_id", "session").orderBy("slot")
    # Every slot has a session.  A left join filters no views beforehand, so this and the moves above share one shuffle.
    ends = (views.groupBy("user_id", "slot")
            .agg(F.max(F.when(F.col("page_before").isNull(), F.col("page"))).alias("first_page"),
                 F.max(F.when(F.col("page_after").isNull(), F.col("page"))).alias("last_page"))
            .join(ev.session_slots(timed).select("user_id", "slot", "session"), ["user_id", "slot"], "left")
            .withColumn("before", F.lag("last_page").over(in_session))
            .withColumn("after", F.lead("first_page").over(in_session)))
    arrivals = ends.select("user_id", F.col("before").alias("from_page"), F.col("first_page").alias("to_page"))
    exits = ends.where(F.col("after").isNull()).select("user_id", F.col("last_page").alias("from_page"),
                                                       F.col("after").alias("to_page"))
    return (within.unionByName(arrivals).unionByName(exits)
            .groupBy("from_page", "to_page", "user_id").agg(F.count("*").alias("n"))
            .groupBy("from_page", "to_page")
            .agg(F.sum("n").alias("transitions"), F.count("*").alias("users")))


def session_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that reach page view, then cart, then purchase, by what brought the session.

    The channel is that of the session's earliest event with a referrer or a search
    query.  Each step joins its events on (user, slot) with the time at which the
    session reached the step before.
    """
    use_utc(spark)
    shared_root(spark)
    given = [F.when(F.trim(key) != "", F.struct("ts", F.lit(rank).alias("rank"), F.lit(channel).alias("channel")))
             for rank, (key, channel) in enumerate([("referrer", "referrer"), ("query", "search")])]
    timed = (ev.timed_user_events(event_table(spark, data_dir, "referrer", "query"))
             .select("user_id", "event_type", "ts", F.coalesce(*given).alias("brought"))
             .withColumn("slot", ev.slot_of(F.col("ts"))).checkpoint())
    signs = timed.groupBy("user_id", "slot").agg(
        F.min("brought").alias("brought"),
        F.min(F.when(F.col("event_type") == "page_view", F.col("ts"))).alias("viewed"))
    session = ["user_id", "session"]
    whole = Window.partitionBy(*session)
    slots = (ev.session_slots(timed).select(*session, "slot").join(signs, ["user_id", "slot"])
             .select(*session, "slot", F.min("viewed").over(whole).alias("viewed"),
                     F.coalesce(F.min("brought").over(whole)["channel"], F.lit("none")).alias("channel")))

    def reached(event_type: str, known: DataFrame, since: str, name: str) -> DataFrame:
        return (timed.where(F.col("event_type") == event_type).select("user_id", "slot", "ts")
                .join(known.where(F.col(since).isNotNull()), ["user_id", "slot"])
                .where(F.col("ts") >= F.col(since)).groupBy(*session).agg(F.min("ts").alias(name)))

    carted = reached("add_to_cart", slots, "viewed", "carted")
    slots = slots.join(carted, session, "left")
    bought = reached("purchase", slots, "carted", "bought")
    steps = ["page_view", "add_to_cart", "purchase"]
    counts = (slots.select(*session, "channel", "viewed", "carted").distinct().join(bought, session, "left")
              .groupBy("channel").agg(*[F.count(c).alias(s) for c, s in zip(["viewed", "carted", "bought"], steps)]))
    rows = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step"), F.col(s).alias("sessions"))
                     for i, s in enumerate(steps, 1)])
    return (counts.select("channel", "page_view", F.inline(rows))
            .select("channel", "step_no", "step", "sessions",
                    F.try_divide("sessions", "page_view").alias("rate")))


def signup_cohort_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """For each day's new sign-ups, how many were active again on each of the next days."""
    use_utc(spark)
    timed = _narrow_timed(spark, data_dir)
    active = timed.select("user_id", F.col("event_day").alias("day")).distinct()
    cohort = (timed.where(F.col("event_type") == "signup")
              .groupBy("user_id").agg(F.min("event_day").alias("cohort_day")))
    sizes = cohort.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    last_day = timed.select(F.max("event_day")).scalar()
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(days - 1), F.datediff(last_day, F.col("cohort_day"))))))
    returns = (active.join(cohort, "user_id")
               .withColumn("day_offset", F.datediff("day", "cohort_day"))
               .where(F.col("day_offset").between(0, days - 1))
               .groupBy("cohort_day", "day_offset").agg(F.count("*").alias("active_users")))
    return (grid.join(returns, ["cohort_day", "day_offset"], "left")
            .select("cohort_day", F.col("day_offset").cast("int"), "cohort_size",
                    F.coalesce("active_users", F.lit(0)).alias("active_users")))


def heavy_users_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most active users with their share of all events."""
    use_utc(spark)
    # Anonymous events form the null group: they count in the total, not the ranking.
    per_user = (event_table(spark, data_dir).groupBy("user_id")
                .agg(F.count("*").alias("events"),
                     F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    order = [F.desc("events"), F.asc("user_id")]
    top = per_user.where(F.col("user_id").isNotNull()).orderBy(*order).limit(k)
    total = per_user.select(F.sum("events")).scalar()
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "events", (F.col("events") / total).alias("share"),
                      timefmt.millis_to_ts(F.col("_first")).alias("first_seen"),
                      timefmt.millis_to_ts(F.col("_last")).alias("last_seen"))


def late_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events ingested over an hour after they happened, per event day and type."""
    use_utc(spark)
    delay = timefmt.seconds_between(F.col("created_at"), F.col("ts"))
    return (_timed(spark, data_dir).withColumn("delay", delay)
            .groupBy(F.col("event_day").alias("day"), "event_type")
            .agg(F.count("*").alias("events"), F.count_if(F.col("delay") > 3600).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest delay per event type."""
    use_utc(spark)
    delay = timefmt.seconds_between(F.col("created_at"), F.col("ts"))
    pct = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000)
    return (_timed(spark, data_dir).withColumn("delay", delay)
            .groupBy("event_type").agg(F.count("*").alias("events"), pct.alias("p"))
            .select("event_type", "events", F.col("p")[0].alias("p50"),
                    F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")))


def heavy_hitter_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users producing at least 1% of all events (error at most 0.5% of events, never over)."""
    use_utc(spark)
    return sketches.heavy_hitters(raw_events(spark, data_dir), "user_id", share=0.01, error=0.005)


def sliding_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users in one-hour windows sliding every 15 minutes."""
    use_utc(spark)
    raw = (raw_events(spark, data_dir)
           .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
           .withColumn("ts", timefmt.millis_to_ts(F.col("timestamp"))))
    return sketches.sliding_distinct(raw, "ts", "user_id", size_minutes=60, slide_minutes=15)


def flag_unusual_event_volume(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Hourly volume per type against its hour-of-day profile, flagging |z| > ``z_limit``.

    Hours of the observed period without events of a type count as zero; the
    grid is built per type from the period's first and last hour, so its size
    follows the length of the period, not the number of events.
    """
    use_utc(spark)
    timed = _timed(spark, data_dir).withColumn("hour", F.date_trunc("hour", "ts"))
    counts = timed.groupBy("event_type", "hour").agg(F.count("*").alias("events"))
    lo = timed.select(F.min("hour")).scalar()
    hi = timed.select(F.max("hour")).scalar()
    types = counts.select("event_type").distinct()
    grid = types.withColumn("hour", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))))
    full = (grid.join(counts, ["event_type", "hour"], "left")
            .withColumn("events", F.coalesce("events", F.lit(0)))
            .withColumn("hod", F.hour("hour")))
    w = Window.partitionBy("event_type", "hod")
    return (full.withColumn("expected", F.avg("events").over(w))
            .withColumn("_std", F.stddev_pop("events").over(w))
            .withColumn("z", F.when(F.col("_std") != 0,
                                    (F.col("events") - F.col("expected")) / F.col("_std")))
            .select("event_type", "hour", F.col("events").cast("bigint"), "expected", "z",
                    F.coalesce(F.abs("z") > z_limit, F.lit(False)).alias("unusual")))


def forecast_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day event volume per type from the observed daily series.

    Two forecasts per type: a least-squares trend over the whole
    daily series (``regr_slope`` / ``regr_intercept``), and the mean of the same
    weekday; ``forecast`` blends them equally and is
    never negative.  Days without events count as zero.
    """
    use_utc(spark)
    timed = _timed(spark, data_dir)
    daily = timed.groupBy("event_type", F.col("event_day").alias("day")).agg(F.count("*").alias("n"))
    first_day, last_day = timed.select(F.min("event_day")).scalar(), timed.select(F.max("event_day")).scalar()
    types = daily.select("event_type").distinct()
    grid = types.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    series = (grid.join(daily, ["event_type", "day"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0)).cast("double"))
              .withColumn("x", F.datediff("day", last_day).cast("double")))
    next_dow = F.dayofweek(F.date_add(last_day, 1))
    fit = series.groupBy("event_type").agg(
        F.regr_slope("n", "x").alias("slope"), F.regr_intercept("n", "x").alias("intercept"),
        F.avg(F.when(F.dayofweek("day") == next_dow, F.col("n"))).alias("same_weekday_mean"),
        F.avg("n").alias("mean_daily"),
        F.max(F.when(F.col("x") == 0, F.col("n"))).alias("last_day_events"))
    trend = F.col("intercept") + F.col("slope")
    return fit.select(
        "event_type", F.date_add(last_day, 1).alias("forecast_day"),
        F.greatest(F.lit(0.0), trend).alias("trend_forecast"),
        F.coalesce("same_weekday_mean", "mean_daily").alias("weekday_forecast"),
        F.greatest(F.lit(0.0), (trend + F.coalesce("same_weekday_mean", "mean_daily")) / 2)
         .alias("forecast"),
        "slope", "mean_daily", "last_day_events")


def detect_bot_accounts(spark: SparkSession, data_dir: str, min_events: int = 50) -> DataFrame:
    """Score accounts for automated activity from their event patterns.

    Per user, from (user, minute) pre-aggregates so a heavy account is split
    across tasks: events, active minutes and hours, peak events per minute,
    events per active minute, share of the busiest event type, error share, and
    share of events at night (00-05 UTC).  Shares count only from ``min_events``
    events on: below that, chance alone makes them extreme.  Each signal is scored against all
    users' robust spread (median and percentiles) and the score is the number of
    signals beyond the 99th percentile; an account is flagged at two or more, or
    when it alone makes at least 5% of all events.  ``known_account`` tells
    whether the user exists in the accounts table.
    """
    use_utc(spark)
    timed = _narrow_timed(spark, data_dir)
    per_min = (timed.groupBy("user_id", F.date_trunc("minute", "ts").alias("minute"))
               .agg(F.count("*").alias("n"),
                    F.count_if(F.col("event_type") == "error").alias("errors"),
                    F.count_if(F.hour("ts") < 5).alias("night")))
    per_type = (timed.groupBy("user_id", "event_type").agg(F.count("*").alias("n"))
                .groupBy("user_id").agg(F.max("n").alias("top_type_events"),
                                        F.count("*").alias("event_types")))
    users = (per_min.groupBy("user_id")
             .agg(F.sum("n").alias("events"), F.count("*").alias("active_minutes"),
                  F.count_distinct(F.date_trunc("hour", "minute")).alias("active_hours"),
                  F.max("n").alias("peak_per_minute"), F.sum("errors").alias("errors"),
                  F.sum("night").alias("night_events"))
             .join(per_type, "user_id")
             .withColumns({
                 "events_per_minute": F.col("events") / F.col("active_minutes"),
                 "top_type_share": F.col("top_type_events") / F.col("events"),
                 "error_share": F.col("errors") / F.col("events"),
                 "night_share": F.col("night_events") / F.col("events"),
             }))
    signals = ["events", "peak_per_minute", "events_per_minute", "active_hours",
               "top_type_share", "error_share", "night_share"]
    judged = {s: F.when(F.col("events") >= min_events, F.col(s)) if s.endswith("_share") else F.col(s) for s in signals}
    limits = users.agg(*[F.percentile_approx(judged[s], 0.99, 10_000).alias(s) for s in signals]).first()
    total = users.select(F.sum("events")).scalar()
    score = sum(F.coalesce(judged[s] > F.lit(limits[s]), F.lit(False)).cast("int") for s in signals)
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", F.lit(True).alias("known_account"))
    return (users.withColumn("score", score)
            .withColumn("event_share", F.col("events") / F.lit(total))
            .withColumn("is_bot", (F.col("score") >= 2) | (F.col("event_share") >= 0.05))
            .join(accounts, "user_id", "left")
            .select("user_id", F.coalesce("known_account", F.lit(False)).alias("known_account"),
                    "events", "event_share", "active_minutes", "active_hours", "peak_per_minute",
                    "events_per_minute", "event_types", "top_type_share", "error_share",
                    "night_share", "score", "is_bot"))


def payload_keys_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payload keys each event type carries, and how often, to catch payload drift.

    Over the event table: one row per (event_type, key) with the events
    carrying that key, their share of the type's events, and the first and last
    event day it was seen.  Only the key list of each payload is extracted
    before deduplication, so the map values are never shuffled.
    """
    use_utc(spark)
    keys = F.map_keys(F.col("event_data"))
    table = ev.event_rows(raw_events(spark, data_dir), keys=keys)
    per_type = table.groupBy("event_type").agg(F.count("*").alias("_type_events"))
    per_key = (table.select("event_type", "event_day", F.explode("keys").alias("key"))
               .groupBy("event_type", "key")
               .agg(F.count("*").alias("events"), F.min("event_day").alias("first_day"),
                    F.max("event_day").alias("last_day")))
    return (per_key.join(per_type, "event_type")
            .select("event_type", "key", "events",
                    (F.col("events") / F.col("_type_events")).alias("share"), "first_day", "last_day"))
