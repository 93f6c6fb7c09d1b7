-- Normalised emails held by two or more accounts.
SELECT lower(trim(email)) AS email, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM user_accounts WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
