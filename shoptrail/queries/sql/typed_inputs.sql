-- Typed views of the raw tables, which every other statement in this folder builds on.
WITH
-- The non-blank records of each CSV object. Only uploads have line breaks within quotes.
csv_records AS (
    SELECT object_name, folder, generate_subscripts(records, 1) - 1 AS record_number, unnest(records) AS record
    FROM (
        SELECT object_name, split_part(object_name, '/', 1) AS folder,
               [regexp_replace(r, '\r$', '')
                FOR r IN regexp_extract_all(content, if(folder = 'uploads', '(?:"[^"]*"|[^"\n])+', '[^\n]+'))
                IF regexp_matches(r, '\S')] AS records
        FROM export_files
        WHERE object_name LIKE '%/%.csv'
    )
),
csv_fields AS (
    SELECT *,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_records
),
csv_headers AS (SELECT object_name, folder, fields AS header FROM csv_fields WHERE record_number = 0),
csv_files AS (
    SELECT object_name, folder, header,
           list_sort([name FOR name IN ['anonymous_id', 'user_id', 'email', 'context_session_id', 'timestamp']
                      || CASE folder WHEN 'pages' THEN ['page_url'] WHEN 'tracks' THEN ['event_name']
                                     ELSE ['order_id', 'order_value', 'items_purchased'] END
                      IF NOT list_contains(header, name)]) AS missing
    FROM csv_headers
),
csv_rows AS (
    SELECT object_name, folder, record_number, header, fields, len(missing) = 0 AS accepted,
           fields[list_position(header, 'anonymous_id')] AS anonymous_id,
           fields[list_position(header, 'user_id')] AS user_id,
           fields[list_position(header, 'email')] AS email,
           fields[list_position(header, 'context_session_id')] AS context_session_id,
           fields[list_position(header, 'timestamp')] AS timestamp,
           fields[list_position(header, 'page_url')] AS page_url,
           fields[list_position(header, 'event_name')] AS event_name,
           fields[list_position(header, 'order_id')] AS order_id,
           fields[list_position(header, 'order_value')] AS order_value,
           fields[list_position(header, 'items_purchased')] AS items_purchased,
           fields[list_position(header, 'full_name')] AS full_name,
           fields[list_position(header, 'country')] AS country,
           fields[list_position(header, 'loyalty_tier')] AS loyalty_tier
    FROM csv_fields JOIN csv_files USING (object_name, folder)
    WHERE record_number > 0
),
-- Table rows have their table as source, exported rows 'csv:' and their folder.
all_messages AS NOT MATERIALIZED (
    SELECT *,
           context_session_id AS session_id,
           context_campaign_source AS campaign_source,
           coalesce(user_id, '') || '||' || lower(coalesce(email, '')) AS user_key,
           make_timestamp(epoch_us(received_at)) AS received,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND timestamp NOT LIKE '0000%'
                THEN try_cast(timestamp AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_full_match(order_value, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
                THEN try_cast(trim(order_value) AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(items_purchased, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(trunc(try_cast(trim(items_purchased) AS DOUBLE)) AS INTEGER) END AS items,
           CASE WHEN page_url IS NOT NULL THEN coalesce(nullif(
               regexp_replace(regexp_extract(page_url, '^[^?#]*'), '^https?://[^/]*', ''), ''), '/') END AS path
    FROM (
        SELECT 'page_views' AS source, 'page_view' AS event_name, * FROM page_views
        UNION ALL BY NAME SELECT 'track_events' AS source, * FROM track_events
        UNION ALL BY NAME SELECT 'order_completed' AS source, * FROM order_completed
        UNION ALL BY NAME SELECT 'identifies' AS source, * FROM identifies
        UNION ALL BY NAME SELECT 'csv:' || folder AS source, true AS exported, * FROM csv_rows WHERE accepted
    )
),
messages AS NOT MATERIALIZED (SELECT * FROM all_messages WHERE exported IS NULL),
views AS (SELECT * FROM messages WHERE source = 'page_views'),
actions AS (SELECT * FROM messages WHERE source = 'track_events'),
shop_events AS (SELECT * FROM messages WHERE source IN ('page_views', 'track_events')),
shop_orders AS (SELECT * FROM messages WHERE source = 'order_completed'),
sign_ins AS (SELECT * FROM messages WHERE source = 'identifies')
