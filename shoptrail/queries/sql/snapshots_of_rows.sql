-- The user snapshot of each snapshot_date in snapshot_rows.
SELECT user_key,
       min(ts) FILTER (NOT is_order) AS event_first_timestamp,
       max(ts) FILTER (NOT is_order) AS event_last_timestamp,
       count(DISTINCT session_id) FILTER (NOT is_order) AS total_sessions,
       count(*) FILTER (NOT is_order) AS total_events,
       min(ts) FILTER (is_order) AS order_first_timestamp,
       max(ts) FILTER (is_order) AS order_last_timestamp,
       sum(amount) FILTER (is_order) AS total_revenue,
       CASE WHEN bool_or(is_order) THEN count(DISTINCT order_id) FILTER (is_order) END AS total_orders,
       CASE WHEN total_orders > 0 THEN total_revenue / total_orders END AS aov,
       CASE WHEN total_sessions = 0 THEN 0 ELSE total_orders / total_sessions END AS conversion_rate,
       (snapshot_date - event_last_timestamp::DATE)::INTEGER AS days_since_last_event,
       (snapshot_date - order_last_timestamp::DATE)::INTEGER AS days_since_last_order,
       snapshot_date
FROM (SELECT *, source LIKE '%order_completed' AS is_order FROM snapshot_rows)
WHERE source != 'identifies'
GROUP BY snapshot_date, user_key
HAVING total_events > 0
