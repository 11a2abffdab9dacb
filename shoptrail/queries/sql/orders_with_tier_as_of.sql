SELECT o.message_id, o.order_id, o.user_id, o.ts AS order_time, o.amount AS order_value,
       s.loyalty_tier, s.ts AS tier_time
FROM (SELECT *, row_number() OVER () AS order_row FROM shop_orders) AS o
LEFT JOIN sign_ins AS s ON s.user_id = o.user_id AND s.ts <= o.ts AND s.loyalty_tier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY s.ts DESC, s.message_id DESC, s.received DESC) = 1
