SELECT order_id, ts AS timestamp, ts::DATE AS order_date, session_id, user_id, email, anonymous_id,
       user_key, amount AS order_value, items AS items_purchased
FROM all_messages
WHERE source = 'csv:order_completed'
