WITH acquired AS (
    SELECT user_key, ts, campaign_source
    FROM views
    WHERE user_key != '||' AND ts IS NOT NULL AND campaign_source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY ts, message_id, received) = 1
)
SELECT a.campaign_source,
       count(DISTINCT a.user_key) AS users,
       count(DISTINCT o.user_key) AS buyers,
       count(DISTINCT (o.user_key, o.order_id)) FILTER (o.order_id IS NOT NULL) AS orders,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS revenue,
       revenue / users AS revenue_per_user
FROM acquired AS a LEFT JOIN shop_orders AS o ON o.user_key = a.user_key AND o.ts >= a.ts
GROUP BY a.campaign_source
