SELECT user_id, arg_max(email, place) AS email, arg_max(full_name, place) AS full_name,
       arg_max(country, place) AS country, arg_max(loyalty_tier, place) AS loyalty_tier,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, row_number() OVER (ORDER BY ts NULLS FIRST, message_id, received) AS place FROM sign_ins)
WHERE user_id IS NOT NULL
GROUP BY user_id
