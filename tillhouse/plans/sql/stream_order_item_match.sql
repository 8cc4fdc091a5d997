-- Distinct valid order rows with the item rows loaded within 24 hours of them.
SELECT o.order_id, customer_id, order_date, total_amount, o._load_timestamp AS order_loaded,
    order_item_id, product_id, quantity, i._load_timestamp AS item_loaded
FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL AND total_amount >= 0) o
LEFT JOIN (SELECT DISTINCT * FROM raw_order_items WHERE order_item_id IS NOT NULL AND quantity > 0) i
    ON i.order_id = o.order_id
    AND i._load_timestamp BETWEEN o._load_timestamp - INTERVAL 24 HOUR AND o._load_timestamp + INTERVAL 24 HOUR
