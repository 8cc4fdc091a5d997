-- Each product's last passing row, without surrogate keys.
WITH passing AS (
    FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY price > 0 AND 1 = row_number() OVER (
        PARTITION BY product_id, _load_timestamp ORDER BY product_name DESC, category DESC, price DESC))
SELECT product_id, product_name, category, price,
    min(_load_timestamp) OVER (PARTITION BY product_id) AS first_loaded, _load_timestamp AS last_loaded
FROM passing
QUALIFY _load_timestamp = max(_load_timestamp) OVER (PARTITION BY product_id)
