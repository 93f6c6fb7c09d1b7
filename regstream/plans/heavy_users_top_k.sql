-- The 20 most active users with their share of all events and first/last event time.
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
u AS (
    SELECT user_id, count(*) AS events, min("timestamp") AS f, max("timestamp") AS l
    FROM ev WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY events DESC, user_id) AS rank, user_id, events,
           events / (SELECT count(*) FROM ev) AS share,
           epoch_ms(f) AS first_seen, epoch_ms(l) AS last_seen
    FROM u
) WHERE rank <= 20
