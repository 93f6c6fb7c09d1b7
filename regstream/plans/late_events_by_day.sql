-- Events ingested more than an hour after their event time, per event day and type.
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
SELECT event_day AS day, event_type, count(*) AS events,
       count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(created_at) - "timestamp" * 1000) / 1e6 AS delay
      FROM ev WHERE "timestamp" IS NOT NULL)
GROUP BY 1, 2
