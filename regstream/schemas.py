"""Schemas of the inputs and of the tables the jobs write.

Schemas are fixed and applied on read: nothing is inferred, so day-part columns
stay zero-padded text and streams can start before any file exists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The registration record's fields, in the producer's order.
RECORD_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code",
    "email", "username", "registered_date", "phone", "picture",
]
# The stored table keeps every field but the producer's id.
PAYLOAD_FIELDS = RECORD_FIELDS[1:]
# Critical fields for completeness checks.
CRITICAL_FIELDS = ["id", "first_name", "last_name", "email", "username", "registered_date"]

MESSAGE_KEY = ["topic", "partition", "offset"]
DAY_PARTS = ["year", "month", "day"]
DEFAULT_TOPIC = "users_created"

# Envelope of a message-broker source (the columns Spark's Kafka source yields).
MESSAGE_ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def record_schema(fields: list[str] = RECORD_FIELDS) -> StructType:
    """All-string parse schema of a registration record."""
    return StructType([StructField(f, StringType()) for f in fields])


# The stored registration table: payload, write time, UTC day parts and the
# message identity, which is the row key.
STORED_USERS = StructType(
    [StructField(f, StringType()) for f in PAYLOAD_FIELDS]
    + [StructField("created_at", TimestampType())]
    + [StructField(p, StringType()) for p in DAY_PARTS]
    + [StructField("topic", StringType()), StructField("partition", IntegerType()),
       StructField("offset", LongType())]
)
STORED_COLUMNS = STORED_USERS.fieldNames()

# Raw activity events as delivered.
RAW_EVENTS = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", LongType()),
    StructField("event_type", StringType()),
    StructField("event_data", MapType(StringType(), StringType())),
    StructField("timestamp", LongType()),
    StructField("created_at", TimestampType()),
])

# Accounts extract.
ACCOUNTS = StructType([
    StructField("user_id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("nationality", StringType()),
    StructField("created_at", TimestampType()),
])

API_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

NATIONALITY_CODES = StructType([
    StructField("nat", StringType()),
    StructField("country", StringType()),
    StructField("region", StringType()),
])

# Body of a random-profile API response.  Numbers that may arrive as text
# (street number, postcode, age) are read as strings so both forms survive.
_S = StringType()
API_PROFILE = StructType([
    StructField("gender", _S),
    StructField("name", StructType([StructField("title", _S), StructField("first", _S),
                                    StructField("last", _S)])),
    StructField("location", StructType([
        StructField("street", StructType([StructField("number", _S), StructField("name", _S)])),
        StructField("city", _S), StructField("state", _S), StructField("country", _S),
        StructField("postcode", _S),
    ])),
    StructField("email", _S),
    StructField("login", StructType([StructField("uuid", _S), StructField("username", _S)])),
    StructField("dob", StructType([StructField("date", _S), StructField("age", _S)])),
    StructField("phone", _S),
    StructField("cell", _S),
    StructField("picture", StructType([StructField("large", _S)])),
    StructField("nat", _S),
])
API_BODY = StructType([
    StructField("results", ArrayType(API_PROFILE)),
    StructField("error", _S),
])

# The typed profile a response flattens to, as a message parse schema.
TYPED_PROFILE = StructType([
    StructField("first_name", StringType()), StructField("last_name", StringType()),
    StructField("gender", StringType()), StructField("email", StringType()),
    StructField("dob", TimestampType()), StructField("age", IntegerType()),
    StructField("phone", StringType()), StructField("cell", StringType()),
    StructField("nationality", StringType()), StructField("picture", StringType()),
    StructField("address", StringType()), StructField("postcode", StringType()),
])
TYPED_PROFILE_COLUMNS = [
    "first_name", "last_name", "gender", "email", "dob", "age", "phone", "cell",
    "nationality", "picture", "address", "postcode",
]

# The documented event table: one row per event id, partitioned by event day.
USER_EVENTS_TABLE = StructType(RAW_EVENTS.fields + [StructField("event_day", DateType())])
USER_EVENTS_TABLE_COLUMNS = [
    "event_id", "user_id", "event_type", "event_data", "timestamp", "created_at", "event_day",
]

# The known activity event types.
EVENT_TYPES = [
    "page_view", "click", "login", "logout", "search", "add_to_cart", "purchase", "signup", "error",
]

# Table schemas by file name, for reading the inputs of a data folder.
TABLE_SCHEMAS = {
    "user_messages": MESSAGE_ENVELOPE,
    "user_events": RAW_EVENTS,
    "user_accounts": ACCOUNTS,
    "created_users": STORED_USERS,
    "api_responses": API_RESPONSES,
    "nationality_codes": NATIONALITY_CODES,
}
