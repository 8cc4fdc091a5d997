-- Every check that fails when the raw rows are validated load by load, without the free-form record.
-- uses: ranked_raw_rows
WITH checks(source_table, key_column, rule_type, rule_column) AS (VALUES
    ('raw_customers', 'customer_id', 'NULL_CHECK', 'name'),
    ('raw_products', 'product_id', 'VALUE_CHECK', 'price'),
    ('raw_orders', 'order_id', 'VALUE_CHECK', 'total_amount'),
    ('raw_order_items', 'order_item_id', 'VALUE_CHECK', 'quantity'),
    ('raw_user_activity', 'activity_id', 'NULL_CHECK', 'activity_time')),
relations(source_table, foreign_key, path, parent_table) AS (VALUES
    ('raw_orders', 'customer_id', '$[0]', 'raw_customers'),
    ('raw_order_items', 'order_id', '$[0]', 'raw_orders'),
    ('raw_order_items', 'product_id', '$[1]', 'raw_products'),
    ('raw_user_activity', 'customer_id', '$[0]', 'raw_customers')),
examined AS (
    FROM ranked_raw_rows JOIN checks USING (source_table)
    QUALIFY id IS NULL OR place = min(place) OVER (PARTITION BY source_table, id, loaded_at)),
inserted AS (
    FROM examined WHERE id IS NOT NULL AND passes
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY source_table, id))
SELECT source_table, id AS business_key, 'NULL_CHECK' AS error_type, key_column AS error_column, loaded_at
FROM examined WHERE id IS NULL
UNION ALL
SELECT source_table, id, rule_type, rule_column, loaded_at FROM examined WHERE NOT passes
UNION ALL
SELECT child.source_table, child.id, 'REFERENCE', foreign_key, child.loaded_at
FROM (SELECT *, json_extract_string(state, path) AS parent_id FROM inserted JOIN relations USING (source_table)) child
ANTI JOIN inserted parent
    ON parent.source_table = parent_table AND parent.id = parent_id AND parent.loaded_at <= child.loaded_at
WHERE parent_id IS NOT NULL
