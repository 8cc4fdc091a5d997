-- Order totals against the list prices of the order date.
-- uses: validate_orders, validate_order_items
WITH priced AS (
    SELECT order_id, total_amount, order_item_id, quantity::DECIMAL(28, 0) AS quantity, price
    FROM validate_orders
    LEFT JOIN validate_order_items i USING (order_id)
    LEFT JOIN (FROM raw_products WHERE price > 0) p
        ON p.product_id = i.product_id AND p._load_timestamp::DATE <= order_date
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY p._load_timestamp DESC, price DESC))
SELECT order_id, total_amount, count(order_item_id) AS item_count, item_count - count(price) AS unpriced_items,
    if(unpriced_items = 0, sum(quantity * price), NULL) AS list_amount, total_amount - list_amount AS difference,
    CASE WHEN item_count = 0 THEN 'NO_ITEMS' WHEN unpriced_items > 0 THEN 'UNPRICED' WHEN difference = 0 THEN 'MATCH'
        WHEN difference > 0 THEN 'OVER' ELSE 'UNDER' END AS status
FROM priced
GROUP BY order_id, total_amount
