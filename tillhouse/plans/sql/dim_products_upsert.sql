-- The products after two upserts, without surrogate keys.
WITH accepted AS (
    SELECT *, if(_load_timestamp < '2024-07-01', 1, 2) AS run_no FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY price > 0 AND 1 = row_number() OVER (PARTITION BY product_id, run_no
        ORDER BY _load_timestamp DESC, product_name DESC, category DESC, price DESC))
SELECT product_id, product_name, category, price,
    CASE WHEN run_no = 1 THEN 'UNTOUCHED' WHEN count(*) OVER runs = 2 THEN 'UPDATED' ELSE 'INSERTED' END AS last_action
FROM accepted
WINDOW runs AS (PARTITION BY product_id)
QUALIFY run_no = max(run_no) OVER runs
