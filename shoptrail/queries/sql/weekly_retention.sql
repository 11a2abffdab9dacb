WITH active AS (
    SELECT DISTINCT user_key, date_trunc('week', ts)::DATE AS monday
    FROM shop_events
    WHERE user_key != '||' AND ts IS NOT NULL
), members AS (
    SELECT user_key, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active
    GROUP BY user_key
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(*) AS active_users, active_users / cohort_size AS retention
FROM active JOIN members USING (user_key)
GROUP BY cohort_week, week_offset, cohort_size
