-- Per UTC ingest day: unknown types, missing time or user, bad amounts and repeated ids.
WITH e AS (
    SELECT *, lower(trim(event_type)) AS t, event_data['amount'] AS amt,
           row_number() OVER (PARTITION BY event_id ORDER BY created_at) AS rn
    FROM user_events
)
SELECT CAST(created_at AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN ('page_view', 'click', 'login', 'logout', 'search',
                                                    'add_to_cart', 'purchase', 'signup', 'error')) AS unknown_type,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE t IN ('purchase', 'add_to_cart')
                          AND (amt IS NULL OR NOT regexp_full_match(amt, '-?[0-9]+([.,][0-9]{1,2})?')
                               OR coalesce(TRY_CAST(replace(amt, ',', '.') AS DECIMAL(38, 2)), 0) < 0)) AS bad_amount,
       count(*) FILTER (WHERE rn > 1) AS repeated_event_id
FROM e GROUP BY 1
