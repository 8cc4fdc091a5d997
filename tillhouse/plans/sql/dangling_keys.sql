-- Every foreign key of a validated row that no validated parent answers.
-- uses: validate_customers, validate_products, validate_orders, validate_order_items, validate_user_activity
WITH unanswered(feed, id, key_column, missing_id, parent_table, loaded_at) AS (
    SELECT 'orders', order_id, 'customer_id', customer_id, 'raw_customers', _load_timestamp
    FROM validate_orders ANTI JOIN validate_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'order_id', order_id, 'raw_orders', _load_timestamp
    FROM validate_order_items ANTI JOIN validate_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'product_id', product_id, 'raw_products', _load_timestamp
    FROM validate_order_items ANTI JOIN validate_products USING (product_id)
    UNION ALL
    SELECT 'user_activity', activity_id, 'customer_id', customer_id, 'raw_customers', _load_timestamp
    FROM validate_user_activity ANTI JOIN validate_customers USING (customer_id))
SELECT * FROM unanswered WHERE missing_id IS NOT NULL
