WITH order_days AS (
    SELECT DISTINCT user_key, min(ts)::DATE AS order_day
    FROM shop_orders
    WHERE user_key != '||' AND order_id IS NOT NULL
    GROUP BY user_key, order_id
    HAVING order_day < '2024-02-01'
), buyers AS (
    SELECT date_trunc('month', dates[1])::DATE AS cohort_month, dates[2] IS NOT NULL AS came_back,
           (coalesce(dates[2], DATE '2024-02-01') - dates[1])::INTEGER AS days
    FROM (SELECT list(order_day ORDER BY order_day) AS dates FROM order_days GROUP BY user_key)
), steps AS (
    SELECT cohort_month, days,
           (SELECT count(*) FROM buyers AS b WHERE b.cohort_month = r.cohort_month AND b.days >= r.days) AS waiting,
           returned
    FROM (SELECT cohort_month, days, count(*) AS returned FROM buyers WHERE came_back GROUP BY ALL) AS r
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY cohort_month ORDER BY days) AS returned_share
FROM steps
