SELECT message_id, received AS received_at, order_id, timestamp, order_value, items_purchased,
       concat_ws(',',
           CASE WHEN coalesce(order_id, '') = '' THEN 'order_id' END,
           CASE WHEN ts IS NULL THEN 'timestamp' END,
           CASE WHEN amount IS NULL OR NOT isfinite(amount) THEN 'order_value' END,
           CASE WHEN items IS NULL THEN 'items_purchased' END) AS failed_checks
FROM shop_orders
WHERE failed_checks != ''
