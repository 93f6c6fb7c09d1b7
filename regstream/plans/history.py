"""The history of each person's profile, and figures that use the profile of their time."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.functions import text, timefmt
from regstream.operators import registrations as reg
from regstream.operators import storage
from regstream.plans.activity import event_table
from regstream.plans.messages import topic_messages
from regstream.plans.stored import stored
from regstream.schemas import MESSAGE_KEY
from regstream.session import path_exists, run_folder, use_utc
from regstream.sources.tables import read_table

PROFILE = ["first_name", "last_name", "gender", "address", "post_code", "username", "phone", "picture"]


def profile_versions(registrations: DataFrame) -> DataFrame:
    """Each person's profile versions with the time for which they were valid.

    ``registrations`` are stored rows, one per message.  A person is an email; a
    registration that changes nothing starts no version.
    """
    at = F.coalesce(timefmt.parse_iso_utc(F.col("registered_date")), F.col("created_at"))
    dated = (registrations.where(F.col("email").contains("@"))
             .select(text.norm_email(F.col("email")).alias("email"), at.alias("valid_from"), *PROFILE,
                     "created_at", *MESSAGE_KEY))
    last = storage.upsert_by_key(dated, ["email", "valid_from"], ["created_at", *MESSAGE_KEY])
    in_time = Window.partitionBy("email").orderBy("valid_from")
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_time)), F.lit(c)) for c in sorted(PROFILE)]
    first = F.lag(F.lit(True)).over(in_time).isNull()
    changed = last.withColumn("changed", F.array_compact(F.array(*differs))).withColumn("first", first)
    return changed.where("first OR size(changed) > 0").select(
        "email", F.row_number().over(in_time).alias("version"), *PROFILE, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed")).alias("changed"))


def merge_registrations(spark: SparkSession, folder: str, new: DataFrame) -> DataFrame:
    """Bring registrations into the history in ``folder`` and return it.

    Only people whom the fresh rows name, or named before a row was replaced, are worked
    out again, from all their registrations: a late one then changes the history where it
    belongs, and rows that came before change nothing.  Each merge writes a new version,
    which counts once both of its tables are complete.
    """
    versions = f"{folder}/versions"
    newest = spark.read.parquet(versions).agg(F.max("name")).first()[0] if path_exists(spark, f"{versions}/_SUCCESS") else None
    name = f"{time.time_ns():020d}"

    def keep(registrations: DataFrame) -> DataFrame:
        registrations.write.parquet(f"{folder}/{name}/registrations")
        return spark.read.schema(new.schema).parquet(f"{folder}/{name}/registrations")

    if newest is None:
        history = profile_versions(keep(storage.upsert_by_key(new)))
    else:
        current = spark.read.schema(new.schema).parquet(f"{folder}/{newest}/registrations")
        known = current.select(*MESSAGE_KEY, F.col("created_at").alias("known_at"), F.col("email").alias("known_email"))
        fresh = (new.join(known, MESSAGE_KEY, "left").where("known_at IS NULL OR created_at > known_at")
                 .select(F.inline(F.array(F.struct("email"), F.struct(F.col("known_email").alias("email"))))))
        people = fresh.select(text.norm_email(F.col("email")).alias("person")).distinct()
        merged = keep(storage.upsert_by_key(current.unionByName(new)))
        theirs = merged.withColumn("person", text.norm_email(F.col("email"))).join(people, "person", "left_semi")
        others = spark.read.parquet(f"{folder}/{newest}/history").join(
            people.withColumnRenamed("person", "email"), "email", "left_anti")
        history = others.unionByName(profile_versions(theirs))
    history.write.parquet(f"{folder}/{name}/history")
    spark.createDataFrame([(name,)], "name string").write.mode("append").parquet(versions)
    return spark.read.parquet(f"{folder}/{name}/history")


def profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each registered person's profile, from stored rows and then the topic."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "profile-history")
    merge_registrations(spark, out_dir, stored(spark, data_dir))
    arrived = reg.to_stored_rows(topic_messages(spark, data_dir), clock=F.col("timestamp"))
    return merge_registrations(spark, out_dir, arrived)


def revenue_by_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by the city in which buyers lived when they bought.

    A buyer's versions never overlap, so each purchase meets one of them at most.
    """
    use_utc(spark)
    accounts = read_table(spark, data_dir, "user_accounts").select("user_id", text.norm_email(F.col("email")).alias("email"))
    homes = accounts.join(profile_history(spark, data_dir), "email").select(
        "user_id", "valid_from", "valid_to", text.city_of(F.col("address")).alias("city"))
    buys = (event_table(spark, data_dir, "currency", "amount")
            .where("event_type = 'purchase' AND timestamp IS NOT NULL")
            .select(F.col("user_id").alias("buyer"), timefmt.millis_to_ts(F.col("timestamp")).alias("ts"),
                    text.norm_code(F.col("currency")).alias("currency"), text.money(F.col("amount")).alias("amount")))
    then = ((F.col("buyer") == F.col("user_id")) & (F.col("ts") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    return (buys.join(homes, then, "left").groupBy("city", "currency", "buyer")
            .agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
            .groupBy("city", "currency")
            .agg(F.sum("purchases").alias("purchases"), F.count("buyer").alias("buyers"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
