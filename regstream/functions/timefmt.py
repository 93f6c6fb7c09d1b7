"""Time parsing and day-part expressions (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC text as the producer writes it: seconds, an optional fraction of
# one to six digits, and a literal Z.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of ISO-8601 UTC text; null when malformed or not a real calendar time."""
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(_ISO_UTC_FORMAT)))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text with six fraction digits and a Z (session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def date_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded year, month and day text of one timestamp (session zone must be UTC).

    All three parts come from the same value, so they never straddle midnight.
    """
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (session zone must be UTC)."""
    return F.to_date(ts)


def millis_to_ts(ms: Column) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(ms)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in whole milliseconds."""
    return F.unix_millis(later) - F.unix_millis(earlier)
