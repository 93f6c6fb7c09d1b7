"""Data-quality flags for registration messages and activity events.

Each check adds flag columns instead of filtering, so one pass can count
violations per day, split accepted from rejected rows, or feed a dashboard.
A flag is null when the field it judges is null: absence is a completeness
problem, not a format problem.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.functions import jsonfields, text, timefmt
from regstream.schemas import EVENT_TYPES, MESSAGE_KEY, RECORD_FIELDS

# Registration dates must not be earlier than this (UTC).
EARLIEST_REGISTRATION = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Tolerated clock skew between a registration date and the message send time.
REGISTRATION_CLOCK_SKEW = "5 minutes"
FRESHNESS_SLA_MS = 30_000
LATE_MS = 48 * 3600 * 1000


def with_message_checks(messages: DataFrame) -> DataFrame:
    """Parse each message as little as each flag needs and attach every registration flag.

    Output: identity, timestamp, raw text ``value``, the 11 parsed fields, and
    ``unparseable``, ``missing_fields``, ``wrong_type_fields``,
    ``null_fields``, format flags (``email_ok`` ...), range flags
    (``gender_ok`` ...), ``reg_ts`` (parsed registered_date) and ``incomplete``.

    The field values and parseability come from the strict string parse; absent
    keys from the object's key list (a cheap tokenizing pass); JSON types from a
    variant-typed parse that runs only on the few messages whose text may hold
    a non-string value.  Column pruning drops whatever a job does not select.
    """
    txt = jsonfields.message_text(F.col("value"))
    base = messages.select(*MESSAGE_KEY, "timestamp", txt.alias("value"))
    parsed = base.select(
        "*",
        jsonfields.parse_record(F.col("value")).alias("r"),
        jsonfields.object_keys(F.col("value")).alias("_keys"),
    )
    unparseable = F.col("r").isNull()
    required = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    types = jsonfields.value_types(F.col("value"))
    none = F.array().cast("array<string>")
    slow = jsonfields.maybe_non_string(F.col("value"))
    return parsed.select(
        *base.columns, *[F.col("r")[f].alias(f) for f in RECORD_FIELDS],
        unparseable.alias("unparseable"),
        F.when(~unparseable, F.sort_array(F.array_except(required, F.col("_keys"))))
         .alias("missing_fields"),
        F.when(~unparseable, F.when(slow, jsonfields.wrong_type_fields(types)).otherwise(none))
         .alias("wrong_type_fields"),
        F.when(~unparseable, F.when(slow, jsonfields.null_valued_fields(types)).otherwise(none))
         .alias("null_fields"),
    ).transform(add_format_flags).transform(add_range_flags).transform(add_completeness)


def _flag(field: str, ok: Column) -> Column:
    return F.when(F.col(field).isNotNull(), F.coalesce(ok, F.lit(False)))


def add_format_flags(df: DataFrame) -> DataFrame:
    """Format flags on the untrimmed text of email, phone, post code, picture and date."""
    return df.withColumns({
        "email_ok": _flag("email", F.col("email").rlike(text.EMAIL_PATTERN)),
        "phone_ok": _flag("phone", F.col("phone").rlike(text.PHONE_PATTERN)),
        "post_code_ok": _flag("post_code", F.col("post_code").rlike(text.POST_CODE_PATTERN)),
        "picture_ok": _flag("picture", F.col("picture").startswith("https://")),
        "registered_date_ok": _flag("registered_date",
                                    timefmt.parse_iso_utc(F.col("registered_date")).isNotNull()),
    })


def add_range_flags(df: DataFrame) -> DataFrame:
    """Allowed-set and bound flags for gender, post code, phone and registration time."""
    reg_ts = timefmt.parse_iso_utc(F.col("registered_date"))
    phone_num = F.substr(F.col("phone"), F.lit(4)).try_cast("bigint")
    latest = F.col("timestamp") + F.expr(f"INTERVAL {REGISTRATION_CLOCK_SKEW}")
    return df.withColumn("reg_ts", reg_ts).withColumns({
        "gender_ok": _flag("gender", F.col("gender").isin("male", "female")),
        "post_code_range_ok": _flag("post_code", F.col("post_code").rlike(text.POST_CODE_PATTERN)
                                    & F.col("post_code").cast("int").between(10000, 99999)),
        "phone_range_ok": _flag("phone", F.col("phone").rlike(text.FR_MOBILE_PATTERN)
                                & phone_num.between(600_000_000, 799_999_999)),
        "registered_ok": _flag("registered_date", F.col("reg_ts").isNotNull()
                               & (F.col("reg_ts") >= F.lit(EARLIEST_REGISTRATION))
                               & (F.col("reg_ts") <= latest)),
    })


def add_completeness(df: DataFrame) -> DataFrame:
    """``incomplete``: a critical field is null or the registration date is unusable."""
    from regstream.schemas import CRITICAL_FIELDS

    any_null = F.lit(False)
    for f in CRITICAL_FIELDS:
        any_null = any_null | F.col(f).isNull()
    return df.withColumn("incomplete", any_null | F.col("reg_ts").isNull())


def with_freshness(checked: DataFrame) -> DataFrame:
    """Latency from registration to send, and the SLA and lateness flags.

    The flags compare the exact microsecond latency; ``latency_ms`` is that
    latency in whole milliseconds, truncated toward zero.
    """
    lat_us = F.unix_micros("timestamp") - F.unix_micros("reg_ts")
    return checked.withColumn("latency_us", lat_us).withColumns({
        "latency_ms": F.expr("latency_us div 1000"),
        "within_sla": F.col("latency_us") <= FRESHNESS_SLA_MS * 1000,
        "late_48h": F.col("latency_us") > LATE_MS * 1000,
    })


def quarantine_reasons(checked: DataFrame) -> DataFrame:
    """Accept or reject each message for strict ingest, with the sorted failed rules."""
    reasons = jsonfields.names_where({
        "bad_email": F.col("email_ok") == F.lit(False),
        "missing_field": F.size("missing_fields") > 0,
        "null_field": F.size("null_fields") > 0,
        "unparseable": F.col("unparseable"),
        "wrong_type": F.size("wrong_type_fields") > 0,
    })
    return checked.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def with_event_checks(raw: DataFrame) -> DataFrame:
    """Flags of raw activity events: unknown type, missing time or user, bad amount."""
    etype = F.lower(F.trim("event_type"))
    amount = F.try_element_at(F.col("event_data"), F.lit("amount"))
    priced = etype.isin("purchase", "add_to_cart")
    num = F.regexp_replace(amount, ",", ".").try_cast("decimal(38,2)")
    bad_amount = priced & (amount.isNull()
                           | ~amount.rlike(text.SIGNED_AMOUNT_PATTERN)
                           | (F.coalesce(num, F.lit(0)) < 0))
    return raw.withColumns({
        "unknown_type": ~F.coalesce(etype.isin(*EVENT_TYPES), F.lit(False)),
        "null_timestamp": F.col("timestamp").isNull(),
        "null_user": F.col("user_id").isNull(),
        "bad_amount": F.coalesce(bad_amount, F.lit(False)),
    })
