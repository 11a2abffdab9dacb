WITH visits AS (
    SELECT session_id, min(ts) AS start_time, max(ts) AS end_time,
           date_diff('second', min(ts), max(ts)) AS duration_seconds,
           count(*) FILTER (source = 'page_views') AS page_count,
           count(*) FILTER (source = 'track_events') AS track_count
    FROM shop_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), urls AS (
    SELECT session_id, list(page_url ORDER BY ts, message_id, received) AS in_order
    FROM views
    WHERE ts IS NOT NULL
    GROUP BY session_id
), sales AS (
    SELECT session_id, count(DISTINCT order_id) AS order_count, sum(amount) AS total FROM shop_orders GROUP BY session_id
)
SELECT visits.*, in_order[1] AS entry_url, in_order[-1] AS exit_url,
       coalesce(order_count, 0) AS orders, coalesce(total, 0) AS revenue
FROM visits LEFT JOIN urls USING (session_id) LEFT JOIN sales USING (session_id)
