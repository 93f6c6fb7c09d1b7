"""Ad-hoc SQL over the stored tables, registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstream.plans import activity, stored
from regstream.session import use_utc
from regstream.sources.tables import read_table, register_views

ADHOC_TABLES = ["created_users", "user_events", "user_accounts", "api_responses", "nationality_codes"]

# A custom aggregation a dashboard might run: activity per event type, with how
# many of the active users have a known account and from how many regions.
ACTIVITY_BY_TYPE_SQL = """
WITH per_user AS (
  SELECT lower(trim(event_type)) AS event_type, user_id, count(*) AS events
  FROM user_events
  GROUP BY lower(trim(event_type)), user_id
)
SELECT e.event_type,
       sum(e.events)               AS events,
       count(DISTINCT e.user_id)   AS users,
       count(DISTINCT a.user_id)   AS known_users,
       count(DISTINCT n.region)    AS regions
FROM per_user e
LEFT JOIN user_accounts a ON e.user_id = a.user_id
LEFT JOIN nationality_codes n ON upper(trim(a.nationality)) = n.nat
GROUP BY e.event_type
"""


def run_sql(spark: SparkSession, data_dir: str, query: str = ACTIVITY_BY_TYPE_SQL,
            args: dict | None = None) -> DataFrame:
    """Register the stored tables as views and run ``query`` in Spark's SQL dialect.

    ``args`` are bound as named parameters (``:name`` in the text).
    """
    use_utc(spark)
    register_views(spark, data_dir, ADHOC_TABLES)
    return spark.sql(query, args=args) if args else spark.sql(query)


# What became of the live registrations: per hour of writing, how many belong to
# an account and how many of those accounts were ever active.
LIVE_REGISTRATIONS_SQL = """
WITH accounts AS (
  SELECT lower(trim(a.email)) AS email, bool_or(e.user_id IS NOT NULL) AS active
  FROM user_accounts a
  LEFT JOIN (SELECT DISTINCT user_id FROM user_events) e ON e.user_id = a.user_id
  WHERE a.email IS NOT NULL
  GROUP BY lower(trim(a.email))
)
SELECT date_trunc('hour', u.created_at) AS hour,
       count(*)                         AS registrations,
       count(a.email)                   AS with_account,
       count_if(a.active)               AS active
FROM created_users u
LEFT JOIN accounts a ON lower(trim(u.email)) = a.email
GROUP BY date_trunc('hour', u.created_at)
"""


def live_tables_sql(spark: SparkSession, data_dir: str, query: str = LIVE_REGISTRATIONS_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run SQL over the tables as analytics sees them.

    ``created_users`` holds the latest write of each message that has not expired,
    ``user_events`` one row per event; repeated writes and deliveries count once.
    """
    use_utc(spark)
    stored.scan_live_users(spark, data_dir).createOrReplaceTempView("created_users")
    activity.load_user_events(spark, data_dir).createOrReplaceTempView("user_events")
    read_table(spark, data_dir, "user_accounts").createOrReplaceTempView("user_accounts")
    return spark.sql(query, args=args) if args else spark.sql(query)
