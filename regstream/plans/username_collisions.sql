-- Usernames carried by two or more ids whose normalised emails differ.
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
u AS (SELECT DISTINCT username, id, lower(trim(email)) AS e FROM pm WHERE username IS NOT NULL AND id IS NOT NULL)
SELECT username, count(DISTINCT id) AS ids, count(DISTINCT e) AS emails
FROM u GROUP BY 1
HAVING count(DISTINCT id) >= 2 AND count(DISTINCT e) + max(CASE WHEN e IS NULL THEN 1 ELSE 0 END) >= 2
