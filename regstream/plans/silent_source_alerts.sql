-- Pauses of over an hour of each topic partition, the last one measured by the newest message of all.
WITH m AS (
    SELECT topic, "partition", "timestamp" AS t, lead("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS n
    FROM user_messages
)
SELECT topic, "partition", t AS silent_since, t + INTERVAL 1 HOUR AS alert_at, n AS resumed_at
FROM m WHERE coalesce(n, (SELECT max("timestamp") FROM user_messages)) > t + INTERVAL 1 HOUR
