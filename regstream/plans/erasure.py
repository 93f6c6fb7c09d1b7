"""Erasing people from every table, as a privacy request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.functions import jsonfields, text
from regstream.schemas import DAY_PARTS, MESSAGE_KEY
from regstream.session import run_folder, use_utc
from regstream.sources.tables import read_table, table_path


def erase_personal_data(spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] = (7, 11, 42, 77, 90),
                        out_dir: str | None = None) -> DataFrame:
    """Write accounts, events, stored registrations and messages anew without the given people.

    Accounts and events are found by user id, registrations and messages by the email of
    the accounts.  Messages without a readable email stay and are listed in the folder
    ``unreadable`` for review.  Returns the rows of each table and how many were erased.
    The source tables stay as they are, and the new ones can serve as the next data folder.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "erased")
    asked = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False))
    accounts = read_table(spark, data_dir, "user_accounts")
    person = text.norm_email(F.col("email")).alias("person")
    people = accounts.where(asked).select(person).distinct()
    messages = read_table(spark, data_dir, "user_messages")
    email = jsonfields.parse_record(jsonfields.message_text(F.col("value")), ["email"])["email"]
    addressed = messages.withColumn("person", text.norm_email(email))
    registrations = read_table(spark, data_dir, "created_users").withColumn("person", person)
    kept = {
        "user_accounts": accounts.where(~asked),
        "user_events": read_table(spark, data_dir, "user_events").where(~asked),
        "created_users": registrations.join(people, "person", "left_anti").drop("person"),
        "user_messages": addressed.join(people, "person", "left_anti").drop("person"),
    }
    addressed.where("person IS NULL").select(*MESSAGE_KEY).write.parquet(f"{out_dir}/unreadable")
    counts = []
    for name, rows in kept.items():
        rows.write.partitionBy(*(DAY_PARTS if name == "created_users" else [])).parquet(table_path(out_dir, name))
        before, after = read_table(spark, data_dir, name).count(), read_table(spark, out_dir, name).count()
        counts.append((name, before, before - after))
    return spark.createDataFrame(counts, "table_name string, rows long, erased long")
