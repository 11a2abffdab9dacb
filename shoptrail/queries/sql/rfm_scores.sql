SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_key, (DATE '2024-02-01' - max(ts)::DATE)::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency,
           round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS monetary
    FROM shop_orders
    WHERE user_key != '||' AND ts IS NOT NULL
    GROUP BY user_key
)
