SELECT ts::DATE AS event_date, count(*) AS event_rows, count(*) FILTER (event_name = 'page_view') AS page_view_rows,
       count(DISTINCT session_id) AS sessions, min(batch) AS first_batch, max(batch) AS last_batch
FROM (
    SELECT *, CASE WHEN received < '2024-01-01' THEN 1 WHEN received < '2024-01-31' THEN 2 ELSE 3 END AS batch
    FROM shop_events
)
GROUP BY ALL
