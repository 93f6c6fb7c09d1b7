"""The registration ingest chain: message bytes to stored rows.

Each step is a ``DataFrame -> DataFrame`` function, so the same chain runs on a
batch read and on a stream (``df.transform(...)``).  None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.functions import ids, jsonfields, timefmt
from regstream.schemas import (
    DAY_PARTS,
    MESSAGE_KEY,
    PAYLOAD_FIELDS,
    RECORD_FIELDS,
    STORED_COLUMNS,
)


def decode_message_value(messages: DataFrame, keep_envelope: bool = True) -> DataFrame:
    """Replace the message bytes by their UTF-8 text, optionally dropping the envelope."""
    text = jsonfields.message_text(F.col("value")).alias("value")
    if keep_envelope:
        return messages.withColumn("value", text)
    return messages.select(text)


def parse_user_json(decoded: DataFrame, fields: list[str] = RECORD_FIELDS,
                    keep: list[str] = MESSAGE_KEY + ["timestamp"]) -> DataFrame:
    """Parse the text ``value`` into the given string fields and expand them.

    Unknown keys are ignored.  Bad input gives null fields but keeps the row,
    which lets the quality checks count it.
    """
    kept = [c for c in keep if c in decoded.columns]
    parsed = jsonfields.parse_record(F.col("value"), fields).alias("r")
    return decoded.select(*kept, parsed).select(*kept, *[F.col("r")[f].alias(f) for f in fields])


def parse_registration_messages(messages: DataFrame, fields: list[str] = RECORD_FIELDS,
                                keep_timestamp: bool = True) -> DataFrame:
    """Every message of the topic with its record fields and its identity.

    ``messages`` should already be restricted to the registration topic.
    """
    keep = MESSAGE_KEY + (["timestamp"] if keep_timestamp else [])
    return parse_user_json(decode_message_value(messages), fields, keep)


def stamp_ingest_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``created_at``: the ingest clock, by default the processing time.

    A stream passes ``current_timestamp()``; a reproducible run passes the
    message timestamp or any other column.
    """
    return df.withColumn("created_at", clock if clock is not None else F.current_timestamp())


def derive_date_parts(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add zero-padded UTC ``year``, ``month`` and ``day`` text of one timestamp."""
    return df.withColumns(timefmt.date_parts(F.col(ts)))


def conform_columns(df: DataFrame, columns: list[str] = STORED_COLUMNS) -> DataFrame:
    """Keep exactly the table's columns, in order; absent ones become typed nulls."""
    from regstream.schemas import STORED_USERS

    types = {f.name: f.dataType for f in STORED_USERS.fields}
    cols = []
    for c in columns:
        if c in df.columns:
            cols.append(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return df.select(*cols)


def filter_null_keys(df: DataFrame, keys: list[str] = DAY_PARTS) -> DataFrame:
    """Drop rows with a null partition-key column."""
    return df.dropna(subset=keys)


def to_stored_rows(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """The whole stateless chain from raw messages to rows of the stored table.

    The payload is parsed without the producer's id; ``created_at`` comes from
    ``clock`` (processing time when None); date parts are UTC; the message
    identity is kept as the row key.
    """
    parsed = parse_registration_messages(messages, PAYLOAD_FIELDS, keep_timestamp=True)
    return stored_rows_from_parsed(parsed, clock)


def stored_rows_from_parsed(parsed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stored-table rows from messages whose payload fields are already parsed."""
    return (parsed
            .transform(lambda d: stamp_ingest_time(d, clock))
            .transform(derive_date_parts)
            .transform(conform_columns)
            .transform(filter_null_keys))


def encode_json_messages(records: DataFrame, fields: list[str] = RECORD_FIELDS,
                         keep: list[str] = MESSAGE_KEY) -> DataFrame:
    """Serialise each record to a UTF-8 JSON message value.

    Null fields are written as JSON null, never omitted, so parsing the value by
    the same rules returns the same record.
    """
    kept = [c for c in keep if c in records.columns]
    return records.select(*kept, jsonfields.record_json(fields).cast("binary").alias("value"))


def assign_surrogate_id(df: DataFrame, key: list[str] = MESSAGE_KEY,
                        name: str = "row_id") -> DataFrame:
    """Add a UUID-shaped key computed only from the message identity."""
    return df.withColumn(name, ids.key_uuid(*[F.col(k) for k in key]))
