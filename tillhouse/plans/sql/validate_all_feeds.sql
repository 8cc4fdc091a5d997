-- Counts of three validation runs: before July 2024, from then on, and with nothing new.
-- uses: ranked_raw_rows
WITH arrivals AS (SELECT *, if(loaded_at < '2024-07-01', 1, 2) AS arrival FROM ranked_raw_rows),
runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, source_table
    FROM (VALUES ('raw_customers'), ('raw_products'), ('raw_orders'), ('raw_order_items'), ('raw_user_activity'))
        AS feeds(source_table)),
modes AS (
    SELECT *, NOT EXISTS (FROM arrivals a WHERE a.source_table = r.source_table AND arrival = run_no) AS used_fallback
    FROM runs r),
rows_read AS (
    SELECT run_no, source_table, id, passes,
        id IS NOT NULL AND place = min(place) OVER (PARTITION BY run_no, source_table, id) AS chosen
    FROM modes JOIN arrivals USING (source_table)
    WHERE arrival = run_no OR (used_fallback AND arrival < run_no)),
entries AS (SELECT source_table, id, min(run_no) AS entered FROM rows_read WHERE chosen AND passes GROUP BY ALL)
SELECT run_no, source_table, used_fallback,
    count(chosen) AS rows_read,
    count(*) FILTER (chosen) AS rows_chosen,
    count(*) FILTER (chosen AND passes) AS rows_valid,
    (SELECT count(*) FROM entries e WHERE e.source_table = m.source_table AND entered = m.run_no) AS rows_inserted,
    (SELECT count(*) FROM entries e WHERE e.source_table = m.source_table AND entered <= m.run_no) AS table_rows
FROM modes m LEFT JOIN rows_read USING (run_no, source_table)
GROUP BY run_no, source_table, used_fallback
