-- Events and distinct users per 5-minute window of event time and type.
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
SELECT time_bucket(INTERVAL 5 MINUTE, epoch_ms("timestamp")) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, epoch_ms("timestamp")) + INTERVAL 5 MINUTE AS window_end,
       event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ev WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
