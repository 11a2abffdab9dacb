SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_rows,
       count(DISTINCT order_id) AS orders, sum(amount) AS revenue, CASE WHEN orders > 0 THEN revenue / orders END AS aov
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * back) AS window_start
    FROM shop_orders, range(4) AS earlier(back)
    WHERE ts IS NOT NULL
)
GROUP BY window_start
