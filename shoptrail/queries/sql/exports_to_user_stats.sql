WITH snapshot_rows AS (
    SELECT *, DATE '2024-02-01' AS snapshot_date
    FROM all_messages
    WHERE source IN ('csv:pages', 'csv:tracks', 'csv:order_completed')
)
-- include: snapshots_of_rows
