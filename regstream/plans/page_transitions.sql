-- Moves from page to page within sessions; null stands for outside.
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
f AS (
    SELECT *, "timestamp" AS t,
           CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) <= 1800000
                THEN 0 ELSE 1 END AS new
    FROM ev WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
g AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f
),
v AS (
    SELECT user_id, event_data['page'] AS page,
           lag(event_data['page']) OVER w AS before, lead(event_data['page']) OVER w AS after
    FROM g WHERE event_type = 'page_view' AND event_data['page'] IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, sid ORDER BY t, event_id)
),
m AS (
    SELECT user_id, before AS from_page, page AS to_page FROM v
    UNION ALL
    SELECT user_id, page, NULL FROM v WHERE after IS NULL
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS users FROM m GROUP BY 1, 2
