WITH types AS (
-- include: csv_schema_inference
)
SELECT source, object_name, column_name, inferred_type,
       CASE WHEN inferred_type IN ('int', 'bigint') THEN value::BIGINT END AS whole_value,
       CASE WHEN inferred_type = 'double' THEN value::DOUBLE END AS double_value,
       CASE WHEN inferred_type = 'timestamp' THEN value::TIMESTAMP END AS time_value,
       CASE WHEN inferred_type = 'string' THEN value END AS text_value
FROM (
    SELECT types.*, object_name, fields[list_position(header, column_name)] AS value
    FROM csv_rows JOIN types ON folder = source
)
WHERE value IS NOT NULL
