WITH versions AS (
    SELECT min(received)::DATE AS booked_date,
           list(CASE WHEN isfinite(amount) THEN amount END ORDER BY received, message_id) AS amounts
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT booked_date, count(*) AS orders,
       count(*) FILTER (amounts[1] IS DISTINCT FROM amounts[-1]) AS amended_orders,
       coalesce(sum(amounts[1]), 0) AS booked_revenue, coalesce(sum(amounts[-1]), 0) AS current_revenue
FROM versions
GROUP BY booked_date
