"""DuckDB SQL reference implementations of two corpus queries, over a ``documents`` table with unique, non-null ids.

They use brute-force comparison without hashing, so they only suit small corpora. The tests check the Spark queries
against them.
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS spelling
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE spelling IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, spelling) > 1)
), checked AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words,
        strlen(array_to_string(lines, '')) AS line_bytes,
        line_bytes - strlen(array_to_string(list_distinct(lines), '')) AS dup_line_bytes
    FROM texts
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN 2 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 2 * dup_line_bytes > line_bytes THEN 'repeated_lines' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END) AS failed_rules
    FROM checked
), hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (failed_rules <> '') AS failures
    FROM judged WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failures / size) AS mean, var_samp(failures / size) AS spread, avg(1 / size) AS chance FROM hosts
), prior AS (
    SELECT spread IS NULL OR mean IN (0, 1) AS is_flat,
        if(chance < 1, (spread / (mean * (1 - mean)) - chance) / (1 - chance), 0) AS correlation,
        if(is_flat, 2, if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000)) AS strength,
        if(is_flat, 0.5, mean) AS centre
    FROM moments
), rates AS (
    SELECT host, (failures + centre * strength) / (size + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    failed_rules, host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), shingles AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM windows WHERE place <= greatest(n_words - 2, 1) GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""
