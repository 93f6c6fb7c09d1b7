-- Ten most viewed pages per UTC day, ties by page text.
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
v AS (
    SELECT event_day AS day, event_data['page'] AS page, count(*) AS views
    FROM ev
    WHERE event_type = 'page_view' AND "timestamp" IS NOT NULL AND event_data['page'] IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, rank, page, views
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page) AS rank FROM v)
WHERE rank <= 10
