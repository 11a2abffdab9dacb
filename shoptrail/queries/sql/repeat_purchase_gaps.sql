SELECT *, row_number() OVER buyer AS order_number,
       date_diff('second', lag(order_time) OVER buyer, order_time) AS seconds_since_previous
FROM (
    SELECT user_key, order_id, min(ts) AS order_time
    FROM shop_orders
    WHERE user_key != '||' AND order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
WINDOW buyer AS (PARTITION BY user_key ORDER BY order_time, order_id)
