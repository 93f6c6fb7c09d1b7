-- Rows and rows with an email per stored day.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT year, month, day, count(*) AS users, count(email) AS with_email FROM up GROUP BY 1, 2, 3
