SELECT anonymous_id, user_id, email, context_session_id, timestamp, full_name, country, loyalty_tier
FROM csv_rows
WHERE folder = 'identifies'
