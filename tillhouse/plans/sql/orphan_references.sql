-- The missing parents and why they are missing.
-- uses: ranked_raw_rows, dangling_keys
SELECT feed || '.' || key_column AS relation, missing_id, count(*) AS child_rows, min(d.loaded_at) AS first_loaded,
    if(parent.id IS NULL, 'UNKNOWN', 'REJECTED') AS cause
FROM dangling_keys d
LEFT JOIN (FROM ranked_raw_rows WHERE place = 1) parent ON source_table = parent_table AND parent.id = missing_id
GROUP BY ALL
