WITH counts AS (SELECT date_trunc('hour', ts) AS slot, count(*) AS n FROM shop_events WHERE ts IS NOT NULL GROUP BY ALL),
history AS (
    SELECT hour_start, days_back, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT slot::DATE + to_hours(h) AS hour_start FROM counts, range(24) AS clock(h))
    CROSS JOIN range(15) AS earlier(days_back)
    LEFT JOIN counts ON slot = hour_start - to_days(days_back::INTEGER)
)
SELECT hour_start, max(n) FILTER (days_back = 0) AS events, avg(n) FILTER (days_back > 0) AS expected,
       stddev_samp(n) FILTER (days_back > 0) AS deviation,
       CASE WHEN count(DISTINCT n) FILTER (days_back > 0) > 1 THEN (events - expected) / deviation END AS z_score
FROM history
GROUP BY hour_start
