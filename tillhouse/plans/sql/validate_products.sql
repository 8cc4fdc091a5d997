-- The last-loaded row of each product, if its price is positive.
SELECT * FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY price > 0 AND 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY _load_timestamp DESC, product_name DESC, category DESC, price DESC)
