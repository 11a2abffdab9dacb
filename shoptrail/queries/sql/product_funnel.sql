WITH steps AS (
    SELECT *, event_name = 'Add To Cart' AS adds,
           ts >= min(ts) FILTER (event_name = 'Product Viewed') OVER (PARTITION BY session_id, product_id) AS seen
    FROM actions
    WHERE event_name IN ('Product Viewed', 'Add To Cart')
      AND ts IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT product_id,
       count(DISTINCT session_id) FILTER (NOT adds) AS viewed,
       count(DISTINCT session_id) FILTER (adds AND seen) AS carted,
       count(DISTINCT session_id) FILTER (adds AND seen AND order_follows) AS ordered,
       count(DISTINCT session_id) FILTER (adds) - carted AS carted_unviewed,
       carted / nullif(viewed, 0) AS cart_rate,
       ordered / nullif(carted, 0) AS order_rate
FROM (
    SELECT *, EXISTS (FROM shop_orders AS o WHERE o.session_id = s.session_id AND o.ts >= s.ts) AS order_follows
    FROM steps AS s
)
GROUP BY product_id
