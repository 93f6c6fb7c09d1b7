-- Accounts without activity in the last 14 days of event data.
WITH ev AS (
    SELECT event_id, user_id, "timestamp", CAST(epoch_ms("timestamp") AS DATE) AS event_day
    FROM (SELECT *, row_number() OVER (
              PARTITION BY event_id
              ORDER BY created_at DESC, "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST,
                       lower(trim(event_type)) DESC) AS rn
          FROM user_events)
    WHERE rn = 1 AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
),
u AS (SELECT user_id, max(event_day) AS last_active_day, count(*) AS events FROM ev GROUP BY 1),
a AS (
    SELECT a.user_id, a.created_at, u.last_active_day, coalesce(u.events, 0) AS events,
           (SELECT max(event_day) FROM ev) - u.last_active_day AS days_inactive
    FROM user_accounts a LEFT JOIN u USING (user_id)
)
SELECT * FROM a WHERE last_active_day IS NULL OR days_inactive >= 14
