-- Days between an event and its load, per load month.
WITH events(source_table, loaded_at, event_day) AS (
    SELECT 'raw_orders', _load_timestamp, order_date FROM raw_orders
    UNION ALL SELECT 'raw_user_activity', _load_timestamp, activity_time::DATE FROM raw_user_activity),
delays AS (
    SELECT source_table, date_trunc('month', loaded_at)::DATE AS load_month,
        (loaded_at::DATE - event_day)::INTEGER AS delay,
        row_number() OVER (PARTITION BY source_table, load_month ORDER BY delay) AS place,
        count(*) OVER (PARTITION BY source_table, load_month) AS n
    FROM events WHERE event_day IS NOT NULL)
SELECT source_table, load_month, count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 1) AS late_rows,
    min(delay) FILTER (place >= 0.5 * n) AS median_days,
    min(delay) FILTER (place >= 0.99 * n) AS p99_days,
    max(delay) AS max_days
FROM delays
GROUP BY ALL
