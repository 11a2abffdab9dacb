SELECT from_path, path AS to_path, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS probability, avg(elapsed) AS mean_seconds
FROM (
    SELECT path, lag(path) OVER visit AS from_path, date_diff('second', lag(ts) OVER visit, ts) AS elapsed
    FROM views
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND path IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY ts, message_id, received)
)
WHERE from_path != path
GROUP BY from_path, path
