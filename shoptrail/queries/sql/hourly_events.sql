SELECT date_trunc('hour', ts) AS hour_start, event_name, count(*) AS events, count(DISTINCT user_key) AS users
FROM shop_events
WHERE ts IS NOT NULL
GROUP BY ALL
