WITH touches AS (
    SELECT DISTINCT user_key, ts, campaign_source FROM views WHERE user_key != '||' AND campaign_source IS NOT NULL
)
SELECT campaign_source, sum(part) AS credited_orders, coalesce(sum(part * amount), 0) AS credited_revenue
FROM (
    SELECT coalesce(t.campaign_source, '(direct)') AS campaign_source, amount,
           1 / count(*) OVER (PARTITION BY order_row) AS part
    FROM (SELECT *, row_number() OVER () AS order_row FROM shop_orders) AS o
    LEFT JOIN touches AS t ON t.user_key = o.user_key AND t.ts BETWEEN o.ts - INTERVAL 7 DAY AND o.ts
)
GROUP BY campaign_source
