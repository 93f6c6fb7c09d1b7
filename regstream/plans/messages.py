"""Jobs over the registration topic (``user_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions import text, timefmt
from regstream.operators import registrations as reg
from regstream.schemas import DEFAULT_TOPIC, MESSAGE_KEY, RECORD_FIELDS
from regstream.session import use_utc
from regstream.sources.messages import peek_messages as peek
from regstream.sources.tables import read_table


def topic_messages(spark: SparkSession, data_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    msgs = read_table(spark, data_dir, "user_messages")
    return msgs.where(F.col("topic") == topic) if topic is not None else msgs


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity, send time and the 11 record fields of every registration message."""
    return reg.parse_registration_messages(topic_messages(spark, data_dir))


def parse_registration_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and parse every message of the registration topic, keeping its identity."""
    use_utc(spark)
    return parsed_messages(spark, data_dir).select(*MESSAGE_KEY, *RECORD_FIELDS)


def unique_records(parsed: DataFrame) -> DataFrame:
    """One row per distinct non-null record id: its earliest copy by (send time, partition, offset).

    Re-sent copies share a payload, so any copy gives the same fields; taking
    the earliest keeps reruns identical however the input is split.
    """
    cols = [c for c in parsed.columns if c != "id"]
    first = F.min_by(F.struct(*cols), F.struct("timestamp", "partition", "offset")).alias("_r")
    return (parsed.where(F.col("id").isNotNull()).groupBy("id").agg(first)
            .select("id", "_r.*").select(*parsed.columns))


def signups_by_day_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per stored day and gender, answered from the raw messages.

    Runs the ingest chain with the send time as the ingest clock; gender is kept
    exactly as parsed and every message counts, copies included.
    """
    use_utc(spark)
    rows = reg.to_stored_rows(topic_messages(spark, data_dir), clock=F.col("timestamp"))
    return rows.groupBy("year", "month", "day", "gender").agg(F.count("*").alias("signups"))


def email_domain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per email domain (case-insensitive) with their share of the total."""
    use_utc(spark)
    recs = unique_records(parsed_messages(spark, data_dir))
    counts = recs.groupBy(text.email_domain(F.col("email")).alias("domain")) \
                 .agg(F.count("*").alias("registrations"))
    total = counts.select(F.sum("registrations")).scalar()
    return counts.withColumn("share", F.col("registrations") / total)


def encode_registration_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise parsed records back to JSON message values (round-trip safe)."""
    use_utc(spark)
    return reg.encode_json_messages(parsed_messages(spark, data_dir))


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """UUID-shaped row keys derived from each message's identity, beside the producer id."""
    use_utc(spark)
    parsed = parsed_messages(spark, data_dir)
    return reg.assign_surrogate_id(parsed).select(*MESSAGE_KEY, "row_id", "id")


def peek_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five messages of the topic, as a console consumer from the beginning."""
    use_utc(spark)
    return peek(topic_messages(spark, data_dir), 5)


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, gaps, tombstones and time span per topic partition, all topics."""
    use_utc(spark)
    msgs = topic_messages(spark, data_dir, topic=None)
    return (msgs.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count("*").alias("messages"),
                 F.count_distinct("offset").alias("_distinct"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .select("topic", "partition", "min_offset", "max_offset", "messages",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct"))
                    .alias("missing"),
                    "tombstones", "first_ts", "last_ts"))


def find_duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids published more than once, with copy count, time span and payload equality."""
    use_utc(spark)
    parsed = parsed_messages(spark, data_dir).where(F.col("id").isNotNull())
    payload = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return (parsed.groupBy("id")
            .agg(F.count("*").alias("copies"),
                 F.min("timestamp").alias("first_offset_ts"),
                 F.max("timestamp").alias("last_offset_ts"),
                 (F.count_distinct(F.md5(payload)) == 1).alias("same_payload"))
            .where(F.col("copies") >= 2))


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames carried by different people: two or more ids whose emails differ."""
    use_utc(spark)
    parsed = parsed_messages(spark, data_dir) \
        .where(F.col("username").isNotNull() & F.col("id").isNotNull())
    per_id = parsed.select("username", "id", text.norm_email(F.col("email")).alias("e")).distinct()
    return (per_id.groupBy("username")
            .agg(F.count_distinct("id").alias("ids"),
                 F.count_distinct("e").alias("emails"),
                 F.max(F.col("e").isNull().cast("int")).alias("_null_email"))
            .where((F.col("ids") >= 2) & (F.col("emails") + F.col("_null_email") >= 2))
            .select("username", "ids", "emails"))


def unique_users_by_email(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The documented users table: one row per email, first registration winning.

    The winner per normalised email is the earliest registration date (unparseable
    last), then the earliest send time, then the lowest (partition, offset).
    ``user_id`` is the winner's message position, partition * 2^40 + offset,
    unique and stable across reruns.  The table is written and read back.
    """
    from regstream.session import run_folder

    use_utc(spark)
    parsed = parsed_messages(spark, data_dir) \
        .withColumn("email_key", text.email_key(F.col("email"))) \
        .where(F.col("email_key").isNotNull()) \
        .withColumn("reg_ts", timefmt.parse_iso_utc(F.col("registered_date")))
    order = F.struct(F.col("reg_ts").isNull(), F.coalesce("reg_ts", F.col("timestamp")),
                     F.col("timestamp"), F.col("partition"), F.col("offset"))
    winner = F.struct("first_name", "last_name", "phone", "reg_ts", "timestamp", "partition", "offset")
    users = (parsed.groupBy("email_key").agg(F.min_by(winner, order).alias("w"))
             .select(
                 (F.shiftleft(F.col("w.partition").cast("bigint"), 40) + F.col("w.offset"))
                 .alias("user_id"),
                 F.col("email_key").alias("email"),
                 "w.first_name", "w.last_name", "w.phone",
                 F.lit(None).cast("string").alias("nationality"),
                 F.coalesce("w.reg_ts", "w.timestamp").alias("created_at")))
    path = out_path or run_folder(spark, "users")
    # Clustered by the key, so a lookup by email reads few row groups.
    users.repartitionByRange("email").sortWithinPartitions("email") \
         .write.mode("errorifexists").parquet(path)
    return spark.read.schema(users.schema).parquet(path)


def registrations_matched_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration matched to existing accounts by email, ignoring case and blanks."""
    use_utc(spark)
    recs = unique_records(parsed_messages(spark, data_dir)) \
        .select("id", "email", text.norm_email(F.col("email")).alias("k"))
    accounts = read_table(spark, data_dir, "user_accounts") \
        .where(F.col("email").isNotNull()) \
        .groupBy(text.norm_email(F.col("email")).alias("k")) \
        .agg(F.min("user_id").alias("user_id"), F.count("*").alias("matches"))
    return (recs.join(accounts, on="k", how="left")
            .select("id", "email", "user_id", F.coalesce("matches", F.lit(0)).alias("matches")))



def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registration ids that belong to one person via shared email or phone, transitively.

    Keys are the normalised email (with an '@') and the phone's last nine
    digits; the group id is the smallest id in the group.
    """
    from regstream.operators.identity import connected_components

    use_utc(spark)
    recs = parsed_messages(spark, data_dir).where(F.col("id").isNotNull())
    keys = recs.select("id", F.explode(F.array(
        F.concat(F.lit("e:"), text.email_key(F.col("email"))),
        F.concat(F.lit("p:"), text.phone_key(F.col("phone"))),
    )).alias("key"))
    return connected_components(keys, node="id", key="key")


def offset_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the topic continues each partition's offsets where the stored table ends.

    Per partition of the registration topic: the last offset already stored,
    the first offset on the topic, and ``gap`` = first - last - 1.  Zero means
    the two line up; a positive gap means messages that are in neither, a
    negative one messages held twice.  Partitions present on one side only
    have a null on the other.
    """
    use_utc(spark)
    from regstream.plans.stored import stored

    kept = (stored(spark, data_dir).where(F.col("topic") == "users_created")
            .groupBy("partition").agg(F.max("offset").alias("last_stored_offset")))
    topic = (topic_messages(spark, data_dir).groupBy("partition")
             .agg(F.min("offset").alias("first_topic_offset")))
    return (kept.join(topic, "partition", "full_outer")
            .withColumn("gap", F.col("first_topic_offset") - F.col("last_stored_offset") - 1))
