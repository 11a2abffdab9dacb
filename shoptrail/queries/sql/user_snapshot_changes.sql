WITH snapshots AS (
    SELECT is_new, user_key,
           count(*) FILTER (source != 'order_completed') AS event_count,
           count(DISTINCT session_id) FILTER (source != 'order_completed') AS session_count,
           CASE WHEN bool_or(source = 'order_completed') THEN count(DISTINCT order_id) END AS order_count,
           round(sum(amount), 2) AS revenue
    FROM messages, (VALUES (false), (true)) AS sides(is_new)
    WHERE source != 'identifies' AND (is_new OR received < '2024-01-01')
    GROUP BY is_new, user_key
    HAVING event_count > 0
)
SELECT n.user_key, if(o.user_key IS NULL, 'insert', 'update') AS change_type,
       o.event_count AS old_events, n.event_count AS new_events,
       o.session_count AS old_sessions, n.session_count AS new_sessions,
       o.order_count AS old_orders, n.order_count AS new_orders,
       o.revenue AS old_revenue, n.revenue AS new_revenue
FROM snapshots AS n LEFT JOIN snapshots AS o ON o.user_key = n.user_key AND NOT o.is_new
WHERE n.is_new AND (old_events IS DISTINCT FROM new_events OR old_sessions IS DISTINCT FROM new_sessions
                    OR old_orders IS DISTINCT FROM new_orders OR old_revenue IS DISTINCT FROM new_revenue)
