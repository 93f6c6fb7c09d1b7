-- Violations of every registration check over the topic's messages.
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
),
f AS (
    SELECT *,
           jv IS NULL AS unparseable,
           jv IS NOT NULL AND len(list_filter(['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture'], lambda x: NOT list_contains(json_keys(jv), x))) > 0 AS missing_field,
           jv IS NOT NULL AND len(list_filter(['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture'],
               lambda x: coalesce(json_type(jv, '$.' || x) NOT IN ('VARCHAR', 'NULL'), false))) > 0 AS wrong_type,
           CASE WHEN email IS NOT NULL THEN coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]*\.[^@\s]*'), false) END = false AS bad_email,
           NOT regexp_full_match(phone, '\+[0-9]{8,15}') AS bad_phone,
           NOT regexp_full_match(post_code, '[0-9]{5}') AS bad_post_code,
           gender NOT IN ('male', 'female') AS bad_gender,
           (id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR username IS NULL
            OR registered_date IS NULL OR reg_ts IS NULL) AS incomplete,
           epoch_us("timestamp") - epoch_us(reg_ts) > 172800000000 AS late_48h
    FROM pm
),
c AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE unparseable) AS unparseable,
           count(*) FILTER (WHERE missing_field) AS missing_field,
           count(*) FILTER (WHERE wrong_type) AS wrong_type,
           count(*) FILTER (WHERE bad_email) AS bad_email,
           count(*) FILTER (WHERE bad_phone) AS bad_phone,
           count(*) FILTER (WHERE bad_post_code) AS bad_post_code,
           count(*) FILTER (WHERE bad_gender) AS bad_gender,
           count(*) FILTER (WHERE incomplete) AS incomplete,
           count(id) - count(DISTINCT id) AS duplicate,
           count(*) FILTER (WHERE late_48h) AS late_48h
    FROM f
)
SELECT check_name, violations, checked FROM c
UNPIVOT (violations FOR check_name IN (unparseable, missing_field, wrong_type, bad_email, bad_phone,
                                        bad_post_code, bad_gender, incomplete, duplicate, late_48h))
