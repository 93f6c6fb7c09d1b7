-- Allowed-set and bound flags; null when the field is null.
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
SELECT topic, "partition", "offset",
       CASE WHEN gender IS NOT NULL THEN gender IN ('male', 'female') END AS gender_ok,
       CASE WHEN post_code IS NOT NULL THEN coalesce(regexp_full_match(post_code, '[0-9]{5}')
            AND TRY_CAST(post_code AS INTEGER) BETWEEN 10000 AND 99999, false) END AS post_code_ok,
       CASE WHEN phone IS NOT NULL THEN coalesce(regexp_full_match(phone, '\+33[0-9]{9}')
            AND TRY_CAST(substr(phone, 4) AS BIGINT) BETWEEN 600000000 AND 799999999, false) END AS phone_ok,
       CASE WHEN registered_date IS NOT NULL THEN coalesce(reg_ts >= TIMESTAMP '2024-01-01 00:00:00'
            AND reg_ts <= CAST("timestamp" AS TIMESTAMP) + INTERVAL 5 MINUTE, false) END AS registered_ok
FROM pm
