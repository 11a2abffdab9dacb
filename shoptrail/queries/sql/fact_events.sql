SELECT anonymous_id, user_id, email, session_id, ts AS timestamp, page_url AS url, event_name,
       ts::DATE AS event_date
FROM shop_events
