-- Daily purchases, valid amounts and revenue per normalised currency.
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
p AS (
    SELECT event_day AS day, upper(trim(event_data['currency'])) AS currency,
           replace(event_data['amount'], ',', '.') AS a
    FROM ev WHERE event_type = 'purchase' AND "timestamp" IS NOT NULL
),
q AS (SELECT *, coalesce(regexp_full_match(a, '[0-9]+(\.[0-9]{1,2})?'), false) AS ok FROM p)
SELECT day, currency, count(*) AS purchases, count(*) FILTER (WHERE ok) AS valid_amounts,
       sum(TRY_CAST(a AS DECIMAL(18, 2))) FILTER (WHERE ok) AS revenue,
       count(*) FILTER (WHERE NOT ok) AS invalid_amounts
FROM q GROUP BY 1, 2
