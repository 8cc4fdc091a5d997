-- Outcome and line counts of every landed file.
-- uses: landed_lines
WITH counts AS (
    SELECT file_path, split_part(file_path, '/', 1) AS folder,
        count(line_no) AS data_lines,
        count(line_no) - count(bad_column) AS rows_loaded,
        count(bad_column) AS rows_rejected,
        count(*) FILTER (len(f) < 4) AS short_lines,
        count(*) FILTER (len(f) > 4) AS long_lines
    FROM landing_files LEFT JOIN landed_lines USING (file_path)
    GROUP BY file_path)
SELECT file_path,
    if(folder IN ('customers', 'products', 'orders', 'order_items', 'user_activity')
        AND regexp_matches(file_path, '/[^/]*' || folder || '[^/]*\.csv$'), folder, NULL) AS feed,
    CASE WHEN feed IS NULL THEN 'IGNORED' WHEN data_lines = 0 THEN 'EMPTY' WHEN rows_rejected = 0 THEN 'LOADED'
        WHEN rows_loaded = 0 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
    data_lines, rows_loaded, rows_rejected, short_lines, long_lines
FROM counts
