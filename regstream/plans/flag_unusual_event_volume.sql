-- Hourly volume per type against its hour-of-day mean and population deviation.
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
e AS (SELECT event_type, date_trunc('hour', epoch_ms("timestamp")) AS h FROM ev WHERE "timestamp" IS NOT NULL),
c AS (SELECT event_type, h, count(*) AS n FROM e GROUP BY 1, 2),
grid AS (
    SELECT t.event_type, g.h
    FROM (SELECT DISTINCT event_type FROM c) t
    CROSS JOIN generate_series((SELECT min(h) FROM e), (SELECT max(h) FROM e), INTERVAL 1 HOUR) g(h)
),
f AS (
    SELECT grid.event_type, grid.h, coalesce(c.n, 0) AS n, hour(grid.h) AS hod
    FROM grid LEFT JOIN c ON c.event_type = grid.event_type AND c.h = grid.h
),
z AS (
    SELECT *, avg(n) OVER w AS expected, stddev_pop(n) OVER w AS sd
    FROM f WINDOW w AS (PARTITION BY event_type, hod)
)
SELECT event_type, h AS hour, n AS events, expected,
       CASE WHEN sd <> 0 THEN (n - expected) / sd END AS z,
       coalesce(abs((n - expected) / nullif(sd, 0)) > 3, false) AS unusual
FROM z
