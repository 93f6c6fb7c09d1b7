-- Versions of each person's profile with the time for which they were valid.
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
rows AS (
    SELECT first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture,
           "timestamp" AS created_at, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month,
           strftime("timestamp", '%d') AS day, topic, "partition", "offset"
    FROM pm
),
u AS (SELECT * FROM created_users UNION ALL SELECT * FROM rows),
up AS (
    SELECT DISTINCT * EXCLUDE (rn)
    FROM (SELECT *, rank() OVER (PARTITION BY topic, "partition", "offset" ORDER BY created_at DESC) AS rn FROM u)
    WHERE rn = 1
),
dated AS (
    SELECT * REPLACE (lower(trim(email)) AS email),
           coalesce(CASE WHEN regexp_full_match(registered_date,
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
                         THEN try_strptime(registered_date, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) END
                    AT TIME ZONE 'UTC', created_at) AS valid_from
    FROM up WHERE contains(email, '@')
),
once AS (
    SELECT *, {'first_name': first_name, 'last_name': last_name, 'gender': gender, 'address': address,
               'post_code': post_code, 'username': username, 'phone': phone, 'picture': picture} AS profile
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY email, valid_from ORDER BY created_at DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
),
compared AS (
    SELECT *, lag(1) OVER w IS NULL AS first, lag(profile) OVER w AS old
    FROM once WINDOW w AS (PARTITION BY email ORDER BY valid_from)
),
listed AS (
    SELECT *, CASE WHEN first THEN CAST([] AS VARCHAR[]) ELSE list_filter([
               CASE WHEN address IS DISTINCT FROM old.address THEN 'address' END,
               CASE WHEN first_name IS DISTINCT FROM old.first_name THEN 'first_name' END,
               CASE WHEN gender IS DISTINCT FROM old.gender THEN 'gender' END,
               CASE WHEN last_name IS DISTINCT FROM old.last_name THEN 'last_name' END,
               CASE WHEN phone IS DISTINCT FROM old.phone THEN 'phone' END,
               CASE WHEN picture IS DISTINCT FROM old.picture THEN 'picture' END,
               CASE WHEN post_code IS DISTINCT FROM old.post_code THEN 'post_code' END,
               CASE WHEN username IS DISTINCT FROM old.username THEN 'username' END], lambda x: x IS NOT NULL) END AS changed
    FROM compared
),
history AS (
    SELECT email, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, gender, address, post_code,
           username, phone, picture, valid_from, lead(valid_from) OVER w AS valid_to, changed
    FROM listed WHERE first OR len(changed) > 0 WINDOW w AS (PARTITION BY email ORDER BY valid_from)
)
SELECT * FROM history
