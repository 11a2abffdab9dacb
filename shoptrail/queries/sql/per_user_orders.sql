SELECT user_key, min(ts) AS order_first_timestamp, max(ts) AS order_last_timestamp,
       sum(amount) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       user_key IN (SELECT user_key FROM shop_events) AS has_events
FROM shop_orders
GROUP BY user_key
