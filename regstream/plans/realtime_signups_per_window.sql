-- Registration messages and parse failures per 10-minute window of send time.
WITH m AS (
    SELECT "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v0
    FROM user_messages WHERE topic = 'users_created'
),
j AS (
    SELECT "timestamp", jv FROM m, LATERAL (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS jv)
)
SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE jv IS NULL OR list_bool_and(list_transform(
           ['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username',
            'registered_date', 'phone', 'picture'], lambda x: json_extract_string(jv, '$.' || x) IS NULL))) AS parse_failures
FROM j GROUP BY 1, 2
