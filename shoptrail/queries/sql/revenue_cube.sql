SELECT grouping(order_month, device_type, identified)::INTEGER AS rolled_up, order_month, device_type, identified,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_key) AS buyers, sum(amount) AS revenue,
       CASE WHEN orders > 0 THEN revenue / orders END AS aov
FROM (
    SELECT *, date_trunc('month', ts)::DATE AS order_month, context_device_type AS device_type,
           user_key != '||' AS identified
    FROM shop_orders
)
GROUP BY CUBE (order_month, device_type, identified)
HAVING count(*) > 0
