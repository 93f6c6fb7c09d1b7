-- Every stored row whose one-day lifetime has not ended at 2024-05-25 12:00 UTC.
SELECT * FROM created_users
WHERE created_at + INTERVAL 86400 SECOND > TIMESTAMPTZ '2024-05-25 12:00:00+00'
