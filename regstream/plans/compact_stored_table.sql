-- The compacted table holds the same rows as the upserted log.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT * FROM up
