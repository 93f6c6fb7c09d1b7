-- Users reaching page view, then add to cart, then purchase, in that order.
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
e AS (SELECT user_id, event_type, "timestamp" AS t FROM ev WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
v AS (SELECT user_id, min(t) AS t1 FROM e WHERE event_type = 'page_view' GROUP BY 1),
c AS (SELECT e.user_id, min(e.t) AS t2 FROM e JOIN v USING (user_id)
      WHERE e.event_type = 'add_to_cart' AND e.t >= v.t1 GROUP BY 1),
p AS (SELECT DISTINCT e.user_id FROM e JOIN c USING (user_id) WHERE e.event_type = 'purchase' AND e.t >= c.t2),
steps AS (
    SELECT 1 AS step_no, 'page_view' AS step, (SELECT count(*) FROM v) AS users
    UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM c)
    UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM p)
)
SELECT step_no, step, users, users / (SELECT count(*) FROM v) AS rate FROM steps
