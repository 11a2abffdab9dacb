WITH snapshot_rows AS (
    SELECT *
    FROM messages, (VALUES (DATE '2024-01-31'), (DATE '2024-02-01')) AS days(snapshot_date)
    WHERE received < snapshot_date OR snapshot_date = '2024-02-01'
)
-- include: snapshots_of_rows
