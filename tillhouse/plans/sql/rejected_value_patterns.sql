-- The rejected values by their shape.
-- uses: ingest_rejected_lines
SELECT feed, bad_column, regexp_replace(regexp_replace(bad_value, '\d+', '9', 'g'), '\pL+', 'a', 'g') AS value_pattern,
    count(*) AS line_count, count(DISTINCT file_path) AS file_count, min(bad_value) AS example
FROM ingest_rejected_lines
GROUP BY ALL
