SELECT source, count(message_id) AS total_rows, total_rows - count(DISTINCT message_id) AS repeated_rows,
       count(message_id) FILTER (timestamp IS NULL) AS missing_times,
       count(timestamp) FILTER (ts IS NULL) AS unreadable_times,
       count(*) FILTER (user_key = '||') AS anonymous_rows,
       count(message_id) FILTER (session_id IS NULL) AS missing_sessions,
       CASE source WHEN 'order_completed' THEN count(order_value) FILTER (amount IS NULL) END AS unreadable_values,
       min(ts) AS first_time, max(ts) AS last_time
FROM (VALUES ('page_views'), ('track_events'), ('order_completed'), ('identifies')) AS sources(source)
LEFT JOIN messages USING (source)
GROUP BY source
