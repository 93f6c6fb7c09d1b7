-- Rows, distinct non-null keys and repeated rows per stored table.
SELECT 'created_users' AS table_name, (SELECT count(*) FROM created_users) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM created_users
                              WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM created_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM created_users)) AS repeated_rows
UNION ALL
SELECT 'user_events', (SELECT count(*) FROM user_events),
       (SELECT count(DISTINCT event_id) FROM user_events),
       (SELECT count(*) FROM user_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_events))
UNION ALL
SELECT 'user_messages', (SELECT count(*) FROM user_messages),
       (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM user_messages
                              WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL)),
       (SELECT count(*) FROM user_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_messages))
