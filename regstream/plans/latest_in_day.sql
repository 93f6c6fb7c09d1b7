-- The latest 20 registrations written on 2024-05-20.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_at DESC, "partition" DESC, "offset" DESC) AS rank,
           created_at, "partition", "offset", username, email
    FROM up WHERE year = '2024' AND month = '05' AND day = '20'
) WHERE rank <= 20
