-- Each day's inserted, renewed and expired registrations, each living for a day from its last write.
WITH writes AS (
    SELECT topic, "partition", "offset", created_at FROM created_users WHERE created_at IS NOT NULL
    UNION
    SELECT topic, "partition", "offset", "timestamp" FROM user_messages
    WHERE topic = 'users_created' AND "timestamp" IS NOT NULL
),
timed AS (
    SELECT created_at, created_at + INTERVAL 86400 SECOND AS ends,
           lag(created_at) OVER w AS before, lead(created_at) OVER w AS after
    FROM writes WINDOW w AS (PARTITION BY topic, "partition", "offset" ORDER BY created_at)
),
changes AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN before + INTERVAL 86400 SECOND > created_at THEN 0 ELSE 1 END AS inserted, 0 AS expired
    FROM timed
    UNION ALL
    SELECT CAST(ends AT TIME ZONE 'UTC' AS DATE), NULL, 1
    FROM timed
    WHERE ends <= (SELECT max(created_at) FROM writes) AND (after IS NULL OR after >= ends)
),
days AS (
    SELECT day, CAST(coalesce(sum(inserted), 0) AS BIGINT) AS inserted,
           count(*) FILTER (inserted = 0) AS renewed, CAST(sum(expired) AS BIGINT) AS expired
    FROM changes GROUP BY day
)
SELECT *, CAST(sum(inserted - expired) OVER (ORDER BY day) AS BIGINT) AS live FROM days
