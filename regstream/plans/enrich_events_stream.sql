-- The event table with the account and country of each event.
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
SELECT ev.*, a.user_id IS NOT NULL AS known_account, a.created_at AS account_created_at, n.country, n.region
FROM ev LEFT JOIN user_accounts a ON ev.user_id = a.user_id
LEFT JOIN nationality_codes n ON upper(trim(a.nationality)) = n.nat
