WITH facts AS (
    SELECT *,
           coalesce(user_id IN (SELECT user_id FROM erasure_requests WHERE user_id != '')
                    OR lower(email) IN (SELECT lower(email) FROM erasure_requests WHERE email != ''), false) AS erased
    FROM messages
    WHERE source != 'identifies'
), snapshot_rows AS (
    FROM facts, (VALUES (DATE '2024-01-01'), (DATE '2024-02-01')) AS dates(snapshot_date)
    WHERE received < snapshot_date
), snapshots AS (
-- include: snapshots_of_rows
)
SELECT table_name, partition_date, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS kept_rows,
       count(DISTINCT user_key) FILTER (NOT erased) AS kept_users, sum(amount) FILTER (NOT erased) AS kept_revenue
FROM (
    SELECT if(source = 'order_completed', 'fact_orders', 'fact_events') AS table_name, ts::DATE AS partition_date,
           user_key, amount, erased
    FROM facts
    UNION ALL
    SELECT 'user_stats', snapshot_date, user_key, total_revenue, user_key IN (SELECT user_key FROM facts WHERE erased)
    FROM snapshots
)
GROUP BY ALL
