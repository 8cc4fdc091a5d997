-- The item lines that load.
-- uses: landed_lines
SELECT f[1] AS order_item_id, f[2] AS order_id, f[3] AS product_id, whole AS quantity,
    landed_at AS _load_timestamp, file_path
FROM landed_lines WHERE feed = 'order_items' AND bad_column IS NULL
