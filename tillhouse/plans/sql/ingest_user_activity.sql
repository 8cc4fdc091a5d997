-- The activity lines that load.
-- uses: landed_lines
SELECT f[1] AS activity_id, f[2] AS customer_id, f[3] AS activity_type, moment AS activity_time,
    landed_at AS _load_timestamp, file_path
FROM landed_lines WHERE feed = 'user_activity' AND bad_column IS NULL
