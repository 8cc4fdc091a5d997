-- Every failed check, without the free-form id, message and record.
-- uses: ranked_raw_rows, dangling_keys
WITH checks(source_table, key_column, rule_type, rule_column) AS (VALUES
    ('raw_customers', 'customer_id', 'NULL_CHECK', 'name'),
    ('raw_products', 'product_id', 'VALUE_CHECK', 'price'),
    ('raw_orders', 'order_id', 'VALUE_CHECK', 'total_amount'),
    ('raw_order_items', 'order_item_id', 'VALUE_CHECK', 'quantity'),
    ('raw_user_activity', 'activity_id', 'NULL_CHECK', 'activity_time')),
examined AS (SELECT * FROM ranked_raw_rows JOIN checks USING (source_table) WHERE id IS NULL OR place = 1),
failures(source_table, business_key, error_type, error_column, loaded_at) AS (
    SELECT source_table, id, 'NULL_CHECK', key_column, loaded_at FROM examined WHERE id IS NULL
    UNION ALL
    SELECT source_table, id, rule_type, rule_column, loaded_at FROM examined WHERE NOT passes
    UNION ALL
    SELECT 'raw_' || feed, id, 'REFERENCE', key_column, loaded_at FROM dangling_keys)
SELECT *, TIMESTAMP '2025-01-01' AS error_timestamp FROM failures
