-- Twenty most frequent normalised search queries with distinct searchers.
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
s AS (
    SELECT lower(trim(event_data['query'])) AS query, user_id
    FROM ev WHERE event_type = 'search' AND event_data['query'] IS NOT NULL
),
c AS (
    SELECT query, count(*) AS searches, count(DISTINCT user_id) AS searchers
    FROM s WHERE query <> '' GROUP BY 1
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY searches DESC, query) AS rank, query, searches, searchers FROM c
) WHERE rank <= 20
