SELECT order_id, ts AS timestamp, ts::DATE AS order_date, session_id, user_id, email, anonymous_id,
       user_key, amount AS order_value, items AS items_purchased, received AS received_at
FROM shop_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received DESC, message_id DESC) = 1
