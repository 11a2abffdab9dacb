SELECT o.message_id, o.order_id, o.user_key, o.ts AS order_time, o.amount AS order_value,
       v.campaign_source, v.ts AS touch_time
FROM (SELECT *, row_number() OVER () AS order_row FROM shop_orders) AS o
LEFT JOIN (SELECT * FROM views WHERE user_key != '||' AND campaign_source IS NOT NULL) AS v
    ON v.user_key = o.user_key AND v.ts BETWEEN o.ts - INTERVAL 7 DAY AND o.ts
QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY v.ts DESC, v.message_id DESC, v.received DESC) = 1
