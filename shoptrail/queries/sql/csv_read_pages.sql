SELECT object_name, anonymous_id, user_id, email, context_session_id, timestamp, page_url
FROM csv_rows
WHERE folder = 'pages' AND accepted
