-- Per UTC send day: messages, incomplete ones, and nulls per critical field.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp", value, decode(value) AS v
    FROM user_messages WHERE topic = 'users_created'
),
j AS (
    SELECT m1.*, jv
    FROM (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv0 FROM m) m1,
         LATERAL (SELECT CASE WHEN json_type(jv0) = 'OBJECT' THEN jv0 END AS jv)
),
pm AS (
    SELECT topic, "partition", "offset", "timestamp", value, jv,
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
           json_extract_string(jv, '$.picture') AS picture,
           CASE WHEN regexp_full_match(json_extract_string(jv, '$.registered_date'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
                THEN try_strptime(json_extract_string(jv, '$.registered_date'),
                                  ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) END AS reg_ts
    FROM j
)
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
                          OR username IS NULL OR registered_date IS NULL OR reg_ts IS NULL) AS incomplete,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE first_name IS NULL) AS null_first_name,
       count(*) FILTER (WHERE last_name IS NULL) AS null_last_name,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE username IS NULL) AS null_username,
       count(*) FILTER (WHERE registered_date IS NULL) AS null_registered_date
FROM pm GROUP BY 1
