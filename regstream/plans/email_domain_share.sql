-- Distinct registrations per email domain with their share.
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
),
r AS (SELECT DISTINCT ON (id) id, email FROM pm WHERE id IS NOT NULL ORDER BY id, "timestamp", "partition", "offset")
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(trim(split_part(email, '@', -1))) END AS domain,
       count(*) AS registrations, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1
