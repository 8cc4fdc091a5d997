-- Every rejected line after its values have been repaired.
-- uses: landed_lines
WITH mended AS (
    SELECT file_path, line_no, feed, landed_at, f,
        if(feed IN ('products', 'order_items'), NULL,
            regexp_replace(time_text, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1')) AS new_time,
        CASE WHEN feed IN ('customers', 'user_activity') THEN NULL
            WHEN regexp_full_match(f[4], '[+-]?\d+,\d{1,2}') THEN replace(f[4], ',', '.')
            WHEN feed = 'order_items' THEN regexp_replace(f[4], ' pcs$', '')
            ELSE regexp_replace(f[4], '^\$', '') END AS new_number
    FROM landed_lines WHERE bad_column IS NOT NULL),
converted AS (
    SELECT *,
        if(regexp_full_match(new_time, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND new_time NOT LIKE '0000%',
            try_strptime(new_time, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS moment,
        if(regexp_full_match(new_number, '[+-]?\d+(\.\d+)?'), new_number, NULL) AS digits,
        if(feed = 'order_items', NULL, try_cast(digits AS DECIMAL(10, 2))) AS money,
        if(feed = 'order_items', try_cast(try_cast(digits AS DECIMAL(38, 0)) AS BIGINT), NULL) AS whole,
        CASE WHEN new_time IS NOT NULL AND moment IS NULL
                THEN CASE feed WHEN 'customers' THEN 'signup_date' WHEN 'orders' THEN 'order_date' ELSE 'activity_time' END
            WHEN new_number IS NOT NULL AND money IS NULL AND whole IS NULL
                THEN CASE feed WHEN 'products' THEN 'price' WHEN 'orders' THEN 'total_amount' ELSE 'quantity' END
            END AS bad_column,
        bad_column IS NULL AS loads
    FROM mended)
SELECT file_path, line_no, feed, if(loads, 'REPLAYED', 'QUARANTINED') AS status, bad_column,
    if(loads, f[1:if(feed = 'orders', 2, 3)], NULL) AS text_values,
    if(loads AND feed <> 'user_activity', moment::DATE, NULL) AS date_value,
    if(loads AND feed = 'user_activity', moment, NULL) AS time_value,
    if(loads, money, NULL) AS amount, if(loads, whole, NULL) AS quantity, if(loads, landed_at, NULL) AS _load_timestamp
FROM converted
