-- Daily events and users per type with the change from the previous calendar day.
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
d AS (
    SELECT event_day AS day, event_type, count(*) AS events, count(DISTINCT user_id) AS users
    FROM ev WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT a.day, a.event_type, a.events, a.users, a.events - b.events AS change
FROM d a LEFT JOIN d b ON b.event_type = a.event_type AND b.day = a.day - 1
