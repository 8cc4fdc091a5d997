-- The product lines that load.
-- uses: landed_lines
SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, money AS price,
    landed_at AS _load_timestamp, file_path
FROM landed_lines WHERE feed = 'products' AND bad_column IS NULL
