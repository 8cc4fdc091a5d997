-- The lines that do not load.
-- uses: landed_lines
SELECT file_path, line_no, feed, bad_column, if(bad_column = 'order_date', f[3], f[4]) AS bad_value, line_text
FROM landed_lines WHERE bad_column IS NOT NULL
