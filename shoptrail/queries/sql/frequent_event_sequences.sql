WITH RECURSIVE steps AS MATERIALIZED (
    SELECT session_id, event_name, row_number() OVER (PARTITION BY session_id ORDER BY ts, message_id) AS place
    FROM (
        SELECT * FROM actions
        WHERE session_id IS NOT NULL AND event_name IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received) = 1
    )
), matches(session_id, pattern, reached) AS (
    SELECT session_id, [event_name], min(place) FROM steps GROUP BY session_id, event_name
    UNION ALL
    SELECT session_id, pattern || [event_name], min(place)
    FROM matches JOIN steps USING (session_id)
    WHERE place > reached AND len(pattern) < 4
    GROUP BY session_id, pattern, event_name
)
SELECT pattern[1] AS step_1, pattern[2] AS step_2, pattern[3] AS step_3, pattern[4] AS step_4,
       count(*) AS sessions, count(*) / total AS support
FROM matches, (SELECT count(DISTINCT session_id) AS total FROM steps)
WHERE len(pattern) > 1
GROUP BY pattern, total
HAVING count(*) * 100 >= total
