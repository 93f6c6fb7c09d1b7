-- Offsets, gaps, tombstones and time span per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM user_messages GROUP BY 1, 2
