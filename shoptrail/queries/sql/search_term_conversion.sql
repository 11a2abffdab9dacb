SELECT term, count(DISTINCT s.message_id) AS searches, count(DISTINCT s.session_id) AS sessions,
       count(DISTINCT o.session_id) AS converted, if(sessions = 0, 0, converted / sessions) AS conversion_rate
FROM (
    SELECT *, trim(regexp_replace(lower(search_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS term
    FROM actions
    WHERE event_name = 'Search'
) AS s
LEFT JOIN shop_orders AS o ON o.session_id = s.session_id AND o.ts >= s.ts
WHERE term != ''
GROUP BY term
