SELECT buyers.user_key, first_order_time, count(ts) AS events_before, count(DISTINCT session_id) AS sessions_before,
       min(ts) AS first_event_time, date_diff('second', min(ts), first_order_time) AS seconds_to_order
FROM (
    SELECT user_key, min(ts) AS first_order_time
    FROM shop_orders
    WHERE user_key != '||' AND ts IS NOT NULL
    GROUP BY user_key
) AS buyers
LEFT JOIN shop_events ON shop_events.user_key = buyers.user_key AND ts <= first_order_time
GROUP BY buyers.user_key, first_order_time
