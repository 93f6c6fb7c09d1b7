-- Errors by the page that the session was last seen on, and how often they end it.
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
f AS (
    SELECT *, "timestamp" AS t,
           CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) <= 1800000
                THEN 0 ELSE 1 END AS new
    FROM ev WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
g AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f
),
p AS (
    SELECT user_id, event_type, event_data['code'] AS code,
           last_value(event_data['page'] IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS page,
           lead(1) OVER w IS NULL AS ends
    FROM g WINDOW w AS (PARTITION BY user_id, sid ORDER BY t, event_id)
)
SELECT page, code, count(*) AS errors, count(DISTINCT user_id) AS users, count(*) FILTER (ends) AS exits
FROM p WHERE event_type = 'error' GROUP BY 1, 2
