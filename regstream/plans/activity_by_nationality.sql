-- Events and distinct users per account country and event type.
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
SELECT n.country, e.event_type, count(*) AS events, count(DISTINCT e.user_id) AS users
FROM ev e
LEFT JOIN user_accounts a ON a.user_id = e.user_id
LEFT JOIN nationality_codes n ON n.nat = upper(trim(a.nationality))
WHERE e.user_id IS NOT NULL
GROUP BY 1, 2
