-- Latest row per message, alive at 2024-05-31 00:00 UTC with a one-day lifetime.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT * FROM up
WHERE created_at <= TIMESTAMPTZ '2024-05-31 00:00:00+00'
  AND created_at + INTERVAL 86400 SECOND > TIMESTAMPTZ '2024-05-31 00:00:00+00'
