-- Rows of the people to erase, found by user id or by their accounts' emails.
WITH people AS (
    SELECT DISTINCT lower(trim(email)) AS email FROM user_accounts WHERE user_id IN (7, 11, 42, 77, 90) AND email IS NOT NULL
),
texts AS (SELECT decode(value) AS v FROM user_messages),
valid AS (SELECT CASE WHEN json_valid(v) THEN v END AS v FROM texts),
mails AS (SELECT CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.email') END AS email FROM valid)
SELECT 'user_accounts' AS table_name, count(*) AS rows, count(*) FILTER (user_id IN (7, 11, 42, 77, 90)) AS erased FROM user_accounts
UNION ALL
SELECT 'user_events', count(*), count(*) FILTER (user_id IN (7, 11, 42, 77, 90)) FROM user_events
UNION ALL
SELECT 'created_users', count(*), count(*) FILTER (lower(trim(email)) IN (SELECT email FROM people)) FROM created_users
UNION ALL
SELECT 'user_messages', count(*), count(*) FILTER (lower(trim(email)) IN (SELECT email FROM people)) FROM mails
