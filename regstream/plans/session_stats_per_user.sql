-- Per user: sessions, events, total and mean session length, largest session.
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
e AS (SELECT user_id, "timestamp" AS t FROM ev WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS new
    FROM e
),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f),
s AS (SELECT user_id, min(t) AS t0, max(t) AS t1, count(*) AS event_count FROM g GROUP BY user_id, sid)
SELECT user_id, count(*) AS sessions, sum(event_count) AS events,
       sum((t1 - t0) / 1000.0) AS total_seconds, avg((t1 - t0) / 1000.0) AS avg_seconds,
       max(event_count) AS max_events
FROM s GROUP BY 1
