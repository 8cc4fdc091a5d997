-- The order fact without its surrogate keys.
-- uses: validate_customers, validate_products, validate_orders, validate_order_items
SELECT order_id, order_item_id,
    if(customer_id IN (SELECT customer_id FROM validate_customers), customer_id, NULL) AS customer_id,
    if(product_id IN (SELECT product_id FROM validate_products), product_id, NULL) AS product_id,
    order_date, quantity, total_amount
FROM validate_orders LEFT JOIN validate_order_items USING (order_id)
