SELECT *, row_number() OVER best_first AS position, row_number() OVER best_first / count(*) OVER () AS buyer_share,
       sum(revenue) OVER best_first / sum(revenue) OVER () AS revenue_share
FROM (SELECT user_key, round(sum(amount), 2) AS revenue FROM shop_orders WHERE user_key != '||' GROUP BY user_key)
WHERE revenue > 0 AND isfinite(revenue)
WINDOW best_first AS (ORDER BY revenue DESC, user_key)
