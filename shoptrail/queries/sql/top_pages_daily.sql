SELECT view_date, (row_number() OVER (PARTITION BY view_date ORDER BY n DESC, path))::INTEGER AS position,
       path, n AS views, users, n / sum(n) OVER (PARTITION BY view_date) AS view_share
FROM (
    SELECT ts::DATE AS view_date, path, count(*) AS n, count(DISTINCT user_key) AS users
    FROM views
    WHERE ts IS NOT NULL AND path IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
