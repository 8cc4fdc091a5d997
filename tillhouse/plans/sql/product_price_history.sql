-- One version per change of a product's valid price.
WITH passing AS (
    FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY price > 0 AND 1 = row_number() OVER (
        PARTITION BY product_id, _load_timestamp ORDER BY product_name DESC, category DESC, price DESC)),
changes AS (
    FROM passing QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY _load_timestamp))
SELECT product_id, (row_number() OVER in_order)::INTEGER AS version_no, price, _load_timestamp AS effective_start,
    lead(_load_timestamp) OVER in_order AS effective_end, effective_end IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY _load_timestamp)
