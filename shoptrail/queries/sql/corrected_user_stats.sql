-- include: repaired_messages
, snapshot_rows AS (
    SELECT * REPLACE (first_value(repaired_time) OVER versions AS ts), DATE '2024-02-01' AS snapshot_date
    FROM repaired
    WINDOW versions AS (
        PARTITION BY source, order_id, if(order_id IS NULL, message_id, NULL)
        ORDER BY received, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER versions = if(source = 'order_completed', count(*) OVER versions, 1)
)
-- include: snapshots_of_rows
