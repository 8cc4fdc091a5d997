-- All customer versions, found by walking through each customer's loads with the open version in hand.
WITH RECURSIVE loads AS (
    FROM raw_customers WHERE customer_id IS NOT NULL AND name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, _load_timestamp ORDER BY name DESC, city DESC, signup_date DESC)),
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _load_timestamp) AS step FROM loads),
walk(customer_id, step, opens, open_name, open_city) AS (
    SELECT customer_id, step, true, name, city FROM steps WHERE step = 1
    UNION ALL
    SELECT s.customer_id, s.step, coalesce(name <> open_name OR city <> open_city, false) AS differs,
        if(differs, name, open_name), if(differs, city, open_city)
    FROM walk w JOIN steps s ON s.customer_id = w.customer_id AND s.step = w.step + 1)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, name, city, signup_date,
    _load_timestamp AS effective_start, lead(_load_timestamp) OVER in_order AS effective_end,
    effective_end IS NULL AS is_current
FROM steps JOIN walk USING (customer_id, step)
WHERE opens
WINDOW in_order AS (PARTITION BY customer_id ORDER BY step)
