WITH step_1 AS (
    SELECT session_id, min(ts) AS t1
    FROM actions
    WHERE event_name = 'Product Viewed' AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY session_id
), step_2 AS (
    SELECT session_id, min(ts) AS t2 FROM step_1 JOIN actions USING (session_id)
    WHERE event_name = 'Add To Cart' AND ts >= t1 GROUP BY session_id
), step_3 AS (
    SELECT session_id, min(ts) AS t3 FROM step_2 JOIN actions USING (session_id)
    WHERE event_name = 'Checkout Started' AND ts >= t2 GROUP BY session_id
), step_4 AS (
    SELECT session_id, min(ts) AS t4 FROM step_3 JOIN shop_orders USING (session_id)
    WHERE ts >= t3 GROUP BY session_id
)
SELECT t1::DATE AS funnel_date, count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out,
       count(t4) AS ordered, count(t4) / count(t1) AS completion_rate
FROM step_1 LEFT JOIN step_2 USING (session_id) LEFT JOIN step_3 USING (session_id) LEFT JOIN step_4 USING (session_id)
GROUP BY funnel_date
