SELECT object_name, order_id, timestamp, context_session_id, user_id, email, anonymous_id,
       order_value, items_purchased
FROM csv_rows
WHERE folder = 'order_completed' AND accepted
