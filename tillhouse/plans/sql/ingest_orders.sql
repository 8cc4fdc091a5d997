-- The order lines that load.
-- uses: landed_lines
SELECT f[1] AS order_id, f[2] AS customer_id, moment::DATE AS order_date, money AS total_amount,
    landed_at AS _load_timestamp, file_path
FROM landed_lines WHERE feed = 'orders' AND bad_column IS NULL
