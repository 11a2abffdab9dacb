-- include: repaired_messages
SELECT source, message_id, ts AS strict_time, lenient_time, lenient_time::DATE AS event_date
FROM lenient
WHERE source IN ('page_views', 'track_events')
