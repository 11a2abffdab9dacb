SELECT 'fact_events' AS table_name, ts::DATE AS partition_date, count(*) AS row_count,
       count(DISTINCT user_key) AS user_keys, NULL::DOUBLE AS revenue
FROM shop_events
GROUP BY ts::DATE
UNION ALL
SELECT 'fact_orders', ts::DATE, count(*), count(DISTINCT user_key), sum(amount)
FROM shop_orders
GROUP BY ts::DATE
UNION ALL
SELECT 'user_stats', DATE '2024-02-01', count(DISTINCT user_key), count(DISTINCT user_key), sum(amount)
FROM (SELECT DISTINCT user_key FROM shop_events) LEFT JOIN shop_orders USING (user_key)
HAVING count(*) > 0
