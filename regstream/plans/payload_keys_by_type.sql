-- Payload keys per event type with how many events carry them and when they were seen.
WITH ev AS (
    SELECT lower(trim(event_type)) AS event_type, event_data, CAST(epoch_ms("timestamp") AS DATE) AS event_day
    FROM (SELECT *, row_number() OVER (
              PARTITION BY event_id
              ORDER BY created_at DESC, "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST,
                       lower(trim(event_type)) DESC, to_json(map_entries(event_data)) DESC NULLS LAST) AS rn
          FROM user_events)
    WHERE rn = 1
),
t AS (SELECT event_type, count(*) AS n FROM ev GROUP BY 1),
k AS (SELECT event_type, event_day, unnest(map_keys(event_data)) AS key FROM ev)
SELECT k.event_type, key, count(*) AS events, count(*) / any_value(t.n) AS share,
       min(event_day) AS first_day, max(event_day) AS last_day
FROM k JOIN t ON t.event_type = k.event_type
GROUP BY k.event_type, key
