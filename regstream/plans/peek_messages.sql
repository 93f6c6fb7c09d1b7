-- The first five messages of the topic by (timestamp, partition, offset).
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS rank, "partition", "offset",
           "timestamp", decode(value) AS value
    FROM user_messages WHERE topic = 'users_created'
) WHERE rank <= 5
