-- Record ids sent more than once, with time span and payload equality.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS v
    FROM user_messages WHERE topic = 'users_created'
),
pm AS (
    SELECT topic, "partition", "offset", "timestamp",
           json_extract_string(jv, '$.id') AS id,
           json_extract_string(jv, '$.first_name') AS first_name,
           json_extract_string(jv, '$.last_name') AS last_name,
           json_extract_string(jv, '$.gender') AS gender,
           json_extract_string(jv, '$.address') AS address,
           json_extract_string(jv, '$.post_code') AS post_code,
           json_extract_string(jv, '$.email') AS email,
           json_extract_string(jv, '$.username') AS username,
           json_extract_string(jv, '$.registered_date') AS registered_date,
           json_extract_string(jv, '$.phone') AS phone,
           json_extract_string(jv, '$.picture') AS picture
    FROM (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv0 FROM m) m1,
         LATERAL (SELECT CASE WHEN json_type(jv0) = 'OBJECT' THEN jv0 END AS jv)
)
SELECT id, count(*) AS copies, min("timestamp") AS first_offset_ts, max("timestamp") AS last_offset_ts,
       count(DISTINCT to_json([first_name, last_name, gender, address, post_code, email, username,
                               registered_date, phone, picture])) = 1 AS same_payload
FROM pm WHERE id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
