WITH paused AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY session_id ORDER BY ts), ts) AS pause
    FROM actions
    WHERE event_name = 'Add To Cart' AND session_id IS NOT NULL AND ts IS NOT NULL
), carts AS (
    SELECT session_id, min(ts) AS first_add_time, max(ts) AS last_add_time,
           count(DISTINCT message_id) AS additions, count(DISTINCT product_id) AS products
    FROM (SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY session_id ORDER BY ts) AS run FROM paused)
    GROUP BY session_id, run
)
SELECT *
FROM carts
WHERE NOT EXISTS (
    SELECT 1 FROM shop_orders AS o
    WHERE o.session_id = carts.session_id AND o.ts BETWEEN last_add_time AND last_add_time + INTERVAL 3600 SECOND
)
