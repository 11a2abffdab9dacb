WITH paused AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY anonymous_id ORDER BY ts), ts) AS pause
    FROM shop_events
    WHERE anonymous_id IS NOT NULL AND ts IS NOT NULL
)
SELECT anonymous_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS events,
       count(*) FILTER (source = 'page_views') AS page_count
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY anonymous_id ORDER BY ts) AS run FROM paused)
GROUP BY anonymous_id, run
