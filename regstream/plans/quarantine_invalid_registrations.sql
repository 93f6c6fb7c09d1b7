-- Strict-ingest verdict per message with the sorted failed rules.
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
r AS (
    SELECT topic, "partition", "offset",
           list_sort(list_filter([
               CASE WHEN CASE WHEN email IS NOT NULL THEN coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]*\.[^@\s]*'), false) END = false THEN 'bad_email' END,
               CASE WHEN jv IS NOT NULL AND len(list_filter(['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture'], lambda x: NOT list_contains(json_keys(jv), x))) > 0
                    THEN 'missing_field' END,
               CASE WHEN jv IS NOT NULL AND len(list_filter(['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture'], lambda x: json_type(jv, '$.' || x) = 'NULL')) > 0
                    THEN 'null_field' END,
               CASE WHEN jv IS NULL THEN 'unparseable' END,
               CASE WHEN jv IS NOT NULL AND len(list_filter(['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture'],
                        lambda x: coalesce(json_type(jv, '$.' || x) NOT IN ('VARCHAR', 'NULL'), false))) > 0
                    THEN 'wrong_type' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM pm
)
SELECT topic, "partition", "offset", len(reasons) = 0 AS accepted, reasons FROM r
