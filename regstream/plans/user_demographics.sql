-- Users by normalised gender and city with their share.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
),
u AS (
    SELECT CASE lower(trim(gender)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim(gender)) END AS gender,
           CASE WHEN strpos(address, ', ') > 0
                THEN trim(split_part(substr(address, strpos(address, ', ') + 2), ',', 1)) END AS city
    FROM up WHERE username IS NOT NULL
)
SELECT gender, city, count(*) AS users, count(*) / (SELECT count(*) FROM u) AS share FROM u GROUP BY 1, 2
