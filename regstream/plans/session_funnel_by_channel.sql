-- Sessions reaching each funnel step, by the channel that brought them.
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
s1 AS (
    SELECT user_id, sid, min(t) FILTER (event_type = 'page_view') AS t1,
           min(t) FILTER (trim(event_data['referrer']) <> '') AS r,
           min(t) FILTER (trim(event_data['query']) <> '') AS q
    FROM g GROUP BY 1, 2
),
s2 AS (
    SELECT s1.*, (SELECT min(t) FROM g WHERE g.user_id = s1.user_id AND g.sid = s1.sid
                  AND event_type = 'add_to_cart' AND t >= t1) AS t2
    FROM s1
),
s3 AS (
    SELECT s2.*, (SELECT min(t) FROM g WHERE g.user_id = s2.user_id AND g.sid = s2.sid
                  AND event_type = 'purchase' AND t >= t2) AS t3,
           CASE WHEN r IS NULL AND q IS NULL THEN 'none' WHEN q IS NULL OR r <= q THEN 'referrer' ELSE 'search' END AS channel
    FROM s2
),
c AS (SELECT channel, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3 FROM s3 GROUP BY 1)
SELECT channel, step_no, step, sessions, sessions / nullif(n1, 0) AS rate
FROM (
    SELECT channel, n1, 1 AS step_no, 'page_view' AS step, n1 AS sessions FROM c
    UNION ALL SELECT channel, n1, 2, 'add_to_cart', n2 FROM c
    UNION ALL SELECT channel, n1, 3, 'purchase', n3 FROM c
)
