-- The customer versions after two merges, without surrogate keys.
WITH accepted AS (
    SELECT *, if(_load_timestamp < '2024-07-01', TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01') AS effective_start
    FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY name IS NOT NULL AND 1 = row_number() OVER (PARTITION BY customer_id, effective_start
        ORDER BY _load_timestamp DESC, name DESC, city DESC, signup_date DESC)),
versions AS (
    FROM accepted
    WINDOW runs AS (PARTITION BY customer_id ORDER BY effective_start)
    QUALIFY name IS DISTINCT FROM lag(name) OVER runs OR city <> lag(city) OVER runs)
SELECT customer_id, name, city, signup_date, effective_start,
    lead(effective_start) OVER (PARTITION BY customer_id ORDER BY effective_start) AS effective_end,
    effective_end IS NULL AS is_current
FROM versions
