-- Registrations of 2024-05-20 in write-time order with their position.
WITH up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn
          FROM created_users)
    WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY created_at, "partition", "offset") AS position, created_at, topic,
       "partition", "offset", first_name, last_name, gender, email, registered_date
FROM up WHERE year = '2024' AND month = '05' AND day = '20'
