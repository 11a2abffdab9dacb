WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (
        SELECT DISTINCT session_id, product_id
        FROM actions
        WHERE event_name = 'Product Viewed' AND session_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_both,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.sessions * b.sessions) AS lift
FROM seen AS a JOIN seen AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
HAVING count(*) >= 2
