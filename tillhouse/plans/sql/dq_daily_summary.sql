-- What became of each load day's raw rows.
-- uses: ranked_raw_rows
SELECT source_table, loaded_at::DATE AS load_date,
    count(*) AS rows_loaded,
    count(*) FILTER (id IS NULL) AS null_id_rows,
    count(id) FILTER (place > 1) AS superseded_rows,
    count(id) FILTER (place = 1 AND NOT passes) AS rejected_rows,
    count(id) FILTER (place = 1 AND passes) AS accepted_rows
FROM ranked_raw_rows
GROUP BY ALL
