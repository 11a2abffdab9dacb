SELECT message_id, order_id, user_key, ts AS timestamp, amount AS order_value
FROM (SELECT DISTINCT * EXCLUDE (received_at, received) FROM shop_orders)
