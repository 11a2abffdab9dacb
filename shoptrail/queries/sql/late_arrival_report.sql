SELECT source, received::DATE AS received_date,
       count(*) FILTER (delay IS NULL) AS untimed,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
       count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS later,
       max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', ts, date_trunc('second', received)) AS delay FROM messages)
GROUP BY ALL
