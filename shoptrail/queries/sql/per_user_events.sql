SELECT user_key, min(ts) AS event_first_timestamp, max(ts) AS event_last_timestamp,
       count(DISTINCT session_id) AS total_sessions, count(*) AS total_events
FROM shop_events
GROUP BY user_key
