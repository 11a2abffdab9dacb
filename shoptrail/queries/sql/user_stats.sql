WITH snapshot_rows AS (SELECT *, DATE '2024-02-01' AS snapshot_date FROM messages)
-- include: snapshots_of_rows
