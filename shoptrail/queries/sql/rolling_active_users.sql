WITH active AS (SELECT DISTINCT user_key, ts::DATE AS day FROM shop_events WHERE user_key != '||' AND ts IS NOT NULL)
SELECT activity_date,
       count(DISTINCT user_key) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_key) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_key) AS users_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
