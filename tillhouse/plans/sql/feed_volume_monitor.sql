-- Every feed's rows per day, judged against the same weekday of the four weeks before.
-- uses: dq_daily_summary
WITH spans AS (
    SELECT source_table, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM dq_daily_summary GROUP BY source_table),
volumes AS (
    SELECT source_table, load_date, coalesce(rows_loaded, 0) AS rows_loaded
    FROM spans LEFT JOIN dq_daily_summary USING (source_table, load_date))
SELECT *, if(count(*) OVER weekdays = 4, median(rows_loaded) OVER weekdays, NULL) AS usual_rows,
    CASE WHEN usual_rows IS NULL THEN 'NEW'
        WHEN rows_loaded < usual_rows / 2 THEN if(rows_loaded = 0, 'SILENT', 'LOW')
        WHEN rows_loaded > usual_rows * 2 THEN 'HIGH' ELSE 'NORMAL' END AS status
FROM volumes
WINDOW weekdays AS (
    PARTITION BY source_table, dayofweek(load_date) ORDER BY load_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
