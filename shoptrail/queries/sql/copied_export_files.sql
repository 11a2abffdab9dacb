SELECT object_name,
       first(object_name) OVER (PARTITION BY folder, content ORDER BY updated_at, object_name) AS original_name,
       data_rows
FROM export_files
JOIN (SELECT object_name, folder, count(*) AS data_rows FROM csv_rows GROUP BY ALL) USING (object_name)
WHERE folder IN ('pages', 'tracks', 'order_completed', 'identifies')
QUALIFY object_name != original_name
