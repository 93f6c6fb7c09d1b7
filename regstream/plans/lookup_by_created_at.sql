-- Latest rows written in [2024-05-12 10:00, 2024-05-13 02:00) UTC.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT * FROM up
WHERE created_at >= TIMESTAMPTZ '2024-05-12 10:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-13 02:00:00+00'
