WITH sales AS (SELECT * FROM shop_orders WHERE user_key != '||' AND ts IS NOT NULL),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_key, date_trunc('month', min(ts))::DATE AS cohort_month FROM sales GROUP BY user_key)
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS lifetime_value
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, ts::DATE)::INTEGER AS month_offset, cohort_size,
           count(DISTINCT user_key) AS buyers, coalesce(sum(amount), 0) AS revenue
    FROM sales JOIN members USING (user_key)
    GROUP BY ALL
)
