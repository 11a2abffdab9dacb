SELECT object_name, anonymous_id, user_id, email, context_session_id, timestamp, event_name
FROM csv_rows
WHERE folder = 'tracks' AND accepted
