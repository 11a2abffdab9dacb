SELECT landing_path, count(*) AS sessions, count(*) FILTER (message_count = 1) AS bounces,
       count(*) FILTER (has_order) AS converted, bounces / sessions AS bounce_rate,
       converted / sessions AS conversion_rate
FROM (
    SELECT first(path ORDER BY ts, message_id, received) AS landing_path,
           count(DISTINCT message_id) AS message_count,
           session_id IN (SELECT session_id FROM shop_orders) AS has_order
    FROM views
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND path IS NOT NULL
    GROUP BY session_id
)
GROUP BY landing_path
