SELECT folder AS source, column_name, count(DISTINCT object_name) AS files, count(value) AS filled_values,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count(try_cast(value AS INTEGER)) FILTER (whole) THEN 'int'
            WHEN count(value) = count(try_cast(value AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN count(value) = count(try_cast(value AS TIMESTAMP)) FILTER (time_shaped) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT named.*, fields[list_position(header, column_name)] AS value,
           regexp_full_match(value, '[+-]?\d+') AS whole,
           regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?') AS time_shaped
    FROM (SELECT object_name, folder, unnest(header) AS column_name FROM csv_headers) AS named
    LEFT JOIN csv_rows USING (object_name)
)
WHERE folder IN ('pages', 'tracks', 'order_completed', 'identifies')
GROUP BY folder, column_name
