WITH snapshot_rows AS (
    SELECT *, month_start::DATE AS snapshot_date
    FROM messages, generate_series(DATE '2023-09-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months(month_start)
    WHERE received < month_start
)
-- include: snapshots_of_rows
