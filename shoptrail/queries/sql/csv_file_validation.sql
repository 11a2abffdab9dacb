SELECT object_name,
       CASE WHEN files.header IS NULL THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       nullif(array_to_string(missing, ','), '') AS missing_columns,
       count(record_number) AS data_rows,
       count(*) FILTER (len(fields) < len(files.header)) AS short_rows,
       count(*) FILTER (len(fields) > len(files.header)) AS long_rows
FROM export_files LEFT JOIN csv_files AS files USING (object_name) LEFT JOIN csv_rows USING (object_name)
WHERE regexp_full_match(object_name, '(pages|tracks|order_completed)/.*\.csv')
GROUP BY ALL
