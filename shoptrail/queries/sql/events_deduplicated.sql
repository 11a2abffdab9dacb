SELECT source, message_id, user_key, session_id, ts AS timestamp, event_name, received AS received_at,
       count(*) OVER (PARTITION BY source, message_id) AS deliveries
FROM shop_events
QUALIFY row_number() OVER (PARTITION BY source, message_id ORDER BY received) = 1
