"""Repairing registration messages that the strict ingest rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.functions import jsonfields, text
from regstream.schemas import RECORD_FIELDS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def entries_of(value: Column) -> Column:
    """Keys of a JSON object in their order, each with its value as text and the value's type."""
    texts = F.map_entries(F.from_json(value, "map<string,string>"))
    typed = F.map_entries(F.from_json(value, "map<string,variant>"))
    return F.zip_with(texts, typed, lambda t, v: F.struct(
        t["key"].alias("key"), t["value"].alias("value"), F.schema_of_variant(v["value"]).alias("type")))


def repaired_field(entries: Column, field: str) -> Column:
    """The entry that gives ``field``: the last with its exact key, or else the last that differs in case only."""
    exact = F.filter(entries, lambda e: e["key"] == field)
    alike = F.filter(entries, lambda e: F.translate(e["key"], UPPER, LOWER) == field)
    return F.try_element_at(F.when(F.size(exact) > 0, exact).otherwise(alike), F.lit(-1))


def repair_messages(rejected: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Repair what the content of a message allows and judge it again.

    ``rejected`` has the text ``value`` and ``unparseable``.  A key in other case supplies a
    missing one; numbers and booleans count as their text.  Nothing is trimmed or made up.
    Adds the fields, ``reasons`` (the rules that still fail) and ``repaired`` (whether none does).
    """
    found = rejected.withColumn("_entries", F.when(~F.col("unparseable"), entries_of(F.col("value")))) \
                    .select("*", *[repaired_field(F.col("_entries"), f).alias(f"_{f}") for f in fields])

    def any_field(rule) -> Column:
        return F.array_contains(F.array(*[F.coalesce(rule(F.col(f"_{f}")), F.lit(False)) for f in fields]), True)

    readable = ~F.col("unparseable")
    reasons = jsonfields.names_where({
        "bad_email": readable & ~F.col("_email.value").rlike(text.EMAIL_PATTERN),
        "missing_field": readable & any_field(lambda e: e.isNull()),
        "null_field": readable & any_field(lambda e: e["type"] == "VOID"),
        "unparseable": F.col("unparseable"),
        "wrong_type": readable & any_field(lambda e: e["type"].startswith("OBJECT") | e["type"].startswith("ARRAY")),
    })
    return found.select(*rejected.columns, *[F.col(f"_{f}.value").alias(f) for f in fields], reasons.alias("reasons")) \
                .withColumn("repaired", F.size("reasons") == 0)
