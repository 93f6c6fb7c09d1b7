-- Responses and profiles per fetch hour and outcome.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
c AS (
    SELECT r.*, jb
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b0 FROM r) r,
         LATERAL (SELECT CASE WHEN json_type(b0) = 'OBJECT' THEN b0 END AS jb)
),
o AS (
    SELECT *, CASE WHEN status <> 200 THEN 'error'
                   WHEN jb IS NULL THEN 'unparseable'
                   WHEN json_type(jb, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(jb, '$.results') = 0 THEN 'empty'
                   ELSE 'ok' END AS outcome
    FROM c
),
el AS (
    SELECT o.response_id, o.fetched_at, t.i + 1 AS position, json_extract(o.jb, '$.results[' || t.i || ']') AS p
    FROM o, LATERAL (SELECT unnest(range(CAST(json_array_length(o.jb, '$.results') AS BIGINT))) AS i) t
    WHERE o.outcome = 'ok'
),
prof AS (
    SELECT response_id, fetched_at, position,
           json_extract_string(p, '$.name.first') AS first_name,
           json_extract_string(p, '$.name.last') AS last_name,
           json_extract_string(p, '$.gender') AS gender,
           json_extract_string(p, '$.email') AS email,
           TRY_CAST(json_extract_string(p, '$.dob.date') AS TIMESTAMPTZ) AS dob,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.dob.age'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(p, '$.dob.age') AS INTEGER) END AS age,
           json_extract_string(p, '$.phone') AS phone,
           json_extract_string(p, '$.cell') AS cell,
           json_extract_string(p, '$.nat') AS nationality,
           json_extract_string(p, '$.picture.large') AS picture,
           json_extract_string(p, '$.location.street.number') || ' ' || json_extract_string(p, '$.location.street.name')
               || ', ' || json_extract_string(p, '$.location.city') || ', ' || json_extract_string(p, '$.location.state')
               || ', ' || json_extract_string(p, '$.location.country') AS address,
           json_extract_string(p, '$.location.postcode') AS postcode
    FROM el
)
SELECT date_trunc('hour', fetched_at) AS hour, outcome, count(*) AS responses,
       sum(CASE WHEN outcome = 'ok' THEN json_array_length(jb, '$.results') ELSE 0 END) AS profiles
FROM o GROUP BY 1, 2
