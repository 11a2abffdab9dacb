SELECT object_name, record_number, anonymous_id, user_id, email, timestamp, full_name, country, loyalty_tier
FROM csv_rows
WHERE folder = 'uploads'
