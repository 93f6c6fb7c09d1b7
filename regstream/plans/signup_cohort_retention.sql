-- Cohort size and users active on each of the 30 days from the first sign-up day.
WITH ev AS (
    SELECT event_id, user_id, lower(trim(event_type)) AS event_type, event_data, "timestamp", created_at,
           CAST(epoch_ms("timestamp") AS DATE) AS event_day
    FROM (SELECT *, row_number() OVER (
              PARTITION BY event_id
              ORDER BY created_at DESC, "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST,
                       lower(trim(event_type)) DESC, to_json(map_entries(event_data)) DESC NULLS LAST) AS rn
          FROM user_events)
    WHERE rn = 1
),
e AS (SELECT user_id, event_type, event_day AS d FROM ev WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_day FROM e WHERE event_type = 'signup' GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (
    SELECT s.cohort_day, s.cohort_size, o.day_offset
    FROM s CROSS JOIN range(0, 30) o(day_offset)
    WHERE s.cohort_day + CAST(o.day_offset AS INTEGER) <= (SELECT max(d) FROM e)
),
a AS (
    SELECT c.cohort_day, x.d - c.cohort_day AS day_offset, count(DISTINCT x.user_id) AS active_users
    FROM c JOIN (SELECT DISTINCT user_id, d FROM e) x USING (user_id)
    WHERE x.d - c.cohort_day BETWEEN 0 AND 29 GROUP BY 1, 2
)
SELECT grid.cohort_day, grid.day_offset, grid.cohort_size, coalesce(a.active_users, 0) AS active_users
FROM grid LEFT JOIN a ON a.cohort_day = grid.cohort_day AND a.day_offset = grid.day_offset
