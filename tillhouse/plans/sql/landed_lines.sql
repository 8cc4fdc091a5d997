-- The data lines of all feed files, split into fields, with the leftmost field that does not convert.
WITH files AS (
    SELECT *, split_part(file_path, '/', 1) AS feed, string_split(content, chr(10)) AS texts FROM landing_files
    WHERE feed IN ('customers', 'products', 'orders', 'order_items', 'user_activity')
        AND contains(split_part(file_path, '/', -1), feed) AND ends_with(file_path, '.csv')),
lines AS (
    SELECT file_path, feed, landed_at, generate_subscripts(texts, 1) AS line_no,
        regexp_replace(unnest(texts), '\r$', '') AS line_text
    FROM files),
fields AS (
    SELECT *, [
        nullif(if(trim(field, ' ') LIKE '"%"', replace(trim(field, ' ')[2:-2], '""', '"'), trim(field, ' ')), '')
        FOR field IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS f
    FROM lines WHERE line_no > 1 AND trim(line_text, ' ') <> ''),
typed AS (
    SELECT *, if(feed = 'orders', f[3], f[4]) AS time_text,
        if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND time_text NOT LIKE '0000%',
            try_strptime(time_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS moment,
        if(regexp_full_match(f[4], '[+-]?\d+(\.\d+)?'), f[4], NULL) AS number_text,
        try_cast(number_text AS DECIMAL(10, 2)) AS money,
        try_cast(try_cast(number_text AS DECIMAL(38, 0)) AS BIGINT) AS whole
    FROM fields)
SELECT *, CASE
    WHEN feed = 'customers' AND f[4] IS NOT NULL AND moment IS NULL THEN 'signup_date'
    WHEN feed = 'products' AND f[4] IS NOT NULL AND money IS NULL THEN 'price'
    WHEN feed = 'orders' AND f[3] IS NOT NULL AND moment IS NULL THEN 'order_date'
    WHEN feed = 'orders' AND f[4] IS NOT NULL AND money IS NULL THEN 'total_amount'
    WHEN feed = 'order_items' AND f[4] IS NOT NULL AND whole IS NULL THEN 'quantity'
    WHEN feed = 'user_activity' AND f[4] IS NOT NULL AND moment IS NULL THEN 'activity_time'
    END AS bad_column
FROM typed
