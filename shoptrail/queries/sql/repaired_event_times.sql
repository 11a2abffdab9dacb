-- include: repaired_messages
SELECT source, message_id, received AS received_at, lenient_time AS client_time, clock, repaired_time AS timestamp
FROM repaired
WHERE source IN ('page_views', 'track_events')
