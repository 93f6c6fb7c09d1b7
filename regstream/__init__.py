"""regstream: Spark jobs for a user-registration and activity ingest service.

Registration messages arrive as JSON on a message topic; activity events arrive
as typed rows with a string-map payload.  The package parses, stamps and
partitions them by day, stores them with keyed upserts and time-based expiry,
checks their quality, and answers demographic, trend, session and ad-hoc SQL
questions.  Every job is a DataFrame plan; batch and streaming share the same
column transforms.
"""

__version__ = "0.1.0"
