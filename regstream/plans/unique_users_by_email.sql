-- One user per normalised email: the earliest registration wins; id from its message position.
WITH m AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v0
    FROM user_messages WHERE topic = 'users_created'
),
pm AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(jv, '$.first_name') AS first_name,
           json_extract_string(jv, '$.last_name') AS last_name,
           json_extract_string(jv, '$.email') AS email,
           json_extract_string(jv, '$.phone') AS phone,
           json_extract_string(jv, '$.registered_date') AS rd
    FROM m, LATERAL (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS jv)
),
k AS (
    SELECT *, lower(trim(email)) AS email_key,
           CASE WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
                THEN try_strptime(rd, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) END AS reg_ts
    FROM pm WHERE strpos(lower(trim(email)), '@') > 0
)
SELECT ("partition"::BIGINT << 40) + "offset" AS user_id, email_key AS email, first_name, last_name, phone,
       CAST(NULL AS VARCHAR) AS nationality, coalesce(reg_ts::TIMESTAMPTZ, "timestamp") AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY email_key
                                   ORDER BY reg_ts NULLS LAST, "timestamp", "partition", "offset") AS rn FROM k)
WHERE rn = 1
