-- The ids with more than one raw row.
-- uses: ranked_raw_rows
SELECT source_table, id AS business_key, count(*) AS raw_rows, count(DISTINCT state) AS distinct_states,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
    count(DISTINCT state) FILTER (loaded_at = latest) > 1 AS tie_conflict,
    bool_or(passes) AND NOT bool_or(passes AND place = 1) AS valid_hidden
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY source_table, id) AS latest FROM ranked_raw_rows)
WHERE id IS NOT NULL
GROUP BY source_table, id
HAVING count(*) > 1
