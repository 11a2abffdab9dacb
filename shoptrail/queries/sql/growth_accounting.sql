WITH active AS (
    SELECT *, monday = min(monday) OVER (PARTITION BY user_key) AS is_first
    FROM (
        SELECT DISTINCT user_key, date_trunc('week', ts)::DATE AS monday
        FROM shop_events
        WHERE user_key != '||' AND ts IS NOT NULL
    )
)
SELECT coalesce(present.monday, past.monday + 7) AS week_start,
       count(*) FILTER (present.is_first) AS new_users,
       count(*) FILTER (present.monday IS NOT NULL AND past.monday IS NOT NULL) AS retained_users,
       count(*) FILTER (NOT present.is_first AND past.monday IS NULL) AS returning_users,
       count(*) FILTER (present.monday IS NULL) AS lapsed_users
FROM active AS present
FULL JOIN active AS past ON present.user_key = past.user_key AND present.monday = past.monday + 7
GROUP BY week_start
