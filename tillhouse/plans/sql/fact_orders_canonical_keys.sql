-- The order fact over raw rows whose ids were repaired first.
WITH customers AS (
    SELECT regexp_replace(customer_id, '^(\d+)\.0+$', '\1') AS id FROM raw_customers
    QUALIFY name IS NOT NULL AND 1 = row_number() OVER (PARTITION BY id ORDER BY _load_timestamp DESC, name DESC)),
products AS (
    SELECT regexp_replace(product_id, '^(\d+)\.0+$', '\1') AS id FROM raw_products
    QUALIFY price > 0 AND 1 = row_number() OVER (
        PARTITION BY id ORDER BY _load_timestamp DESC, product_name DESC, category DESC, price DESC)),
headers AS (
    FROM (SELECT regexp_replace(COLUMNS('_id$'), '^(\d+)\.0+$', '\1'), order_date, total_amount, _load_timestamp
        FROM raw_orders WHERE order_id IS NOT NULL)
    QUALIFY total_amount >= 0 AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY _load_timestamp DESC, customer_id DESC, order_date DESC, total_amount DESC)),
items AS (
    FROM (SELECT regexp_replace(COLUMNS('_id$'), '^(\d+)\.0+$', '\1'), quantity, _load_timestamp
        FROM raw_order_items WHERE order_item_id IS NOT NULL)
    QUALIFY quantity > 0 AND 1 = row_number() OVER (
        PARTITION BY order_item_id ORDER BY _load_timestamp DESC, order_id DESC, product_id DESC, quantity DESC))
SELECT order_id, order_item_id, c.id AS customer_id, p.id AS product_id, order_date, quantity, total_amount
FROM headers
LEFT JOIN items USING (order_id)
LEFT JOIN customers c ON c.id = headers.customer_id
LEFT JOIN products p ON p.id = items.product_id
