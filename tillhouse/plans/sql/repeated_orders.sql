-- The orders with the customer, date and amount of an order that was loaded before them.
-- uses: validate_orders
SELECT order_id, customer_id, order_date, total_amount, first_value(order_id) OVER alike AS original_id,
    regexp_replace(order_id, '^(\d+)\.0+$', '\1') = regexp_replace(original_id, '^(\d+)\.0+$', '\1') AS is_respelling
FROM validate_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, order_date, total_amount ORDER BY _load_timestamp, order_id)
QUALIFY row_number() OVER alike > 1
