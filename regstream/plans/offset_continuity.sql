-- Last stored offset and first topic offset per partition, and the gap between them.
WITH k AS (SELECT "partition", max("offset") AS last_stored_offset FROM created_users
           WHERE topic = 'users_created' GROUP BY 1),
t AS (SELECT "partition", min("offset") AS first_topic_offset FROM user_messages
      WHERE topic = 'users_created' GROUP BY 1)
SELECT coalesce(k."partition", t."partition") AS "partition", last_stored_offset, first_topic_offset,
       first_topic_offset - last_stored_offset - 1 AS gap
FROM k FULL OUTER JOIN t ON k."partition" = t."partition"
