-- Accounts and their share per normalised nationality, with country and region.
SELECT upper(trim(a.nationality)) AS nationality, n.country, n.region, count(*) AS accounts,
       count(*) / (SELECT count(*) FROM user_accounts) AS share
FROM user_accounts a LEFT JOIN nationality_codes n ON n.nat = upper(trim(a.nationality))
GROUP BY 1, 2, 3
