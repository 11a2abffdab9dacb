-- include: persons
SELECT person_id,
       count(*) FILTER (source != 'order_completed') AS total_events,
       count(*) FILTER (source != 'order_completed' AND user_key = '||') AS anonymous_events,
       count(DISTINCT session_id) FILTER (source != 'order_completed') AS total_sessions,
       CASE WHEN bool_or(source = 'order_completed') THEN count(DISTINCT order_id) END AS total_orders,
       sum(amount) AS total_revenue
FROM named JOIN persons ON identifier = ids[1]
WHERE source != 'identifies'
GROUP BY person_id
HAVING total_events > 0
