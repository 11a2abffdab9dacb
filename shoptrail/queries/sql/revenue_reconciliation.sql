SELECT bucket, is_repeat, count(*) AS order_rows, count(*) - count(amount) AS rows_without_value,
       coalesce(sum(amount), 0) AS revenue
FROM (
    SELECT amount,
           CASE WHEN user_key NOT IN (SELECT user_key FROM shop_events) THEN 'no_events'
                WHEN user_key = '||' THEN 'anonymous' ELSE 'identified' END AS bucket,
           order_id IS NOT NULL
               AND row_number() OVER (PARTITION BY order_id ORDER BY received, message_id) > 1 AS is_repeat
    FROM shop_orders
)
GROUP BY bucket, is_repeat
