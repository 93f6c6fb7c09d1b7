-- Activity per event type with known users and regions (the default ad-hoc query).
SELECT lower(trim(e.event_type))   AS event_type,
       count(*)                    AS events,
       count(DISTINCT e.user_id)   AS users,
       count(DISTINCT a.user_id)   AS known_users,
       count(DISTINCT n.region)    AS regions
FROM user_events e
LEFT JOIN user_accounts a ON e.user_id = a.user_id
LEFT JOIN nationality_codes n ON upper(trim(a.nationality)) = n.nat
GROUP BY lower(trim(e.event_type))
