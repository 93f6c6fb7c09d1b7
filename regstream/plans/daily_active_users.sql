-- Distinct active users, events and anonymous events per UTC event day.
WITH ev AS (
    SELECT event_id, user_id, lower(trim(event_type)) AS event_type, event_data, "timestamp", created_at,
           CAST(epoch_ms("timestamp") AS DATE) AS event_day
    FROM (SELECT *, row_number() OVER (
              PARTITION BY event_id
              ORDER BY created_at DESC, "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST,
                       lower(trim(event_type)) DESC, to_json(map_entries(event_data)) DESC NULLS LAST) AS rn
          FROM user_events)
    WHERE rn = 1
)
SELECT event_day AS day, count(DISTINCT user_id) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM ev WHERE "timestamp" IS NOT NULL
GROUP BY 1
