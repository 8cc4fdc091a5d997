-- What each feed loaded per landing day.
-- uses: landed_lines
SELECT feed, landed_at::DATE AS landed_date, count(DISTINCT file_path) AS file_count, count(*) AS rows_loaded,
    count(DISTINCT f[1]) AS distinct_ids
FROM landed_lines WHERE bad_column IS NULL
GROUP BY ALL
