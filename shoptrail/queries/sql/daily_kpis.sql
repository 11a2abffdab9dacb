SELECT ts::DATE AS activity_date,
       count(DISTINCT user_key) FILTER (source != 'order_completed') AS users,
       count(DISTINCT session_id) FILTER (source != 'order_completed') AS sessions,
       count(*) FILTER (source != 'order_completed') AS events,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(amount), 0) AS revenue,
       CASE WHEN orders > 0 THEN revenue / orders END AS aov,
       CASE WHEN sessions > 0 THEN orders / sessions ELSE 0 END AS conversion_rate
FROM messages
WHERE source != 'identifies' AND ts IS NOT NULL
GROUP BY activity_date
