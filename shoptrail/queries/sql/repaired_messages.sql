-- Each message with its leniently read time, the verdict on that time, and the time to go by.
WITH lenient AS (
    SELECT *, try_cast(part.day || ' ' || if(part.time = '', '0:0:0', part.time) AS TIMESTAMP)
                  - to_minutes(coalesce(try_cast(part.sign || part.hours AS INTEGER) * 60
                                        + try_cast(part.sign || part.minutes AS INTEGER), 0)) AS lenient_time
    FROM (
        SELECT *, regexp_extract(
            timestamp,
            '^ *(\d{4}-\d\d?-\d\d?)'
                || '(?:[ T]((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)? *$',
            ['day', 'time', 'sign', 'hours', 'minutes']
        ) AS part
        FROM messages
    )
), repaired AS (
    SELECT *,
           CASE WHEN lenient_time IS NULL THEN 'unreadable'
                WHEN floor(epoch(lenient_time)) - floor(epoch(received)) > 60 THEN 'ahead'
                WHEN floor(epoch(received)) - floor(epoch(lenient_time)) > 30 * 86400 THEN 'behind'
                ELSE 'ok' END AS clock,
           if(clock = 'ok', lenient_time, received) AS repaired_time
    FROM lenient
)
