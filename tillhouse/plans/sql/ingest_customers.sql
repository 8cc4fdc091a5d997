-- The customer lines that load.
-- uses: landed_lines
SELECT f[1] AS customer_id, f[2] AS name, f[3] AS city, moment::DATE AS signup_date,
    landed_at AS _load_timestamp, file_path
FROM landed_lines WHERE feed = 'customers' AND bad_column IS NULL
