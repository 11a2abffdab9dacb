SELECT c.session_id, c.ts AS checkout_time, o.order_id, o.ts AS order_time,
       date_diff('second', c.ts, o.ts) AS seconds_to_order
FROM (
    SELECT DISTINCT session_id, ts
    FROM actions
    WHERE event_name = 'Checkout Started' AND session_id IS NOT NULL AND ts IS NOT NULL
) AS c
LEFT JOIN (SELECT DISTINCT session_id, ts, order_id FROM shop_orders WHERE order_id IS NOT NULL) AS o
    ON o.session_id = c.session_id AND o.ts BETWEEN c.ts AND c.ts + INTERVAL 1800 SECOND
