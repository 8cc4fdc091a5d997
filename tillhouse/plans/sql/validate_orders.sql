-- The last-loaded row of each order, if its amount is not negative.
SELECT * FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY total_amount >= 0 AND 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY _load_timestamp DESC, customer_id DESC, order_date DESC, total_amount DESC)
