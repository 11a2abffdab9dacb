SELECT anonymous_id, max(burst) AS peak_views, first(ts ORDER BY burst DESC, ts) AS peak_start, count(*) AS total_views
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY anonymous_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
    ) AS burst
    FROM (SELECT DISTINCT anonymous_id, message_id, ts FROM views WHERE anonymous_id IS NOT NULL AND ts IS NOT NULL)
)
GROUP BY anonymous_id
HAVING peak_views >= 30
