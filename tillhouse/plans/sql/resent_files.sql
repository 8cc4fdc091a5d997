-- The feed files whose text equals that of an earlier file of the same feed.
SELECT file_path, split_part(file_path, '/', 1) AS feed, landed_at, strlen(content) AS file_bytes,
    first_value(file_path) OVER copies AS original_path, first_value(landed_at) OVER copies AS original_landed_at
FROM landing_files
WHERE feed IN ('customers', 'products', 'orders', 'order_items', 'user_activity')
    AND contains(split_part(file_path, '/', -1), feed) AND ends_with(file_path, '.csv')
WINDOW copies AS (PARTITION BY feed, content ORDER BY landed_at, file_path)
QUALIFY row_number() OVER copies > 1
