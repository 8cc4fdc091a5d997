-- The last-loaded row of each item, if its quantity is positive.
SELECT * FROM raw_order_items
WHERE order_item_id IS NOT NULL
QUALIFY quantity > 0 AND 1 = row_number() OVER (
    PARTITION BY order_item_id ORDER BY _load_timestamp DESC, order_id DESC, product_id DESC, quantity DESC)
