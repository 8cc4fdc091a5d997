-- How raw foreign keys match raw parents, before and after id repair.
-- uses: ranked_raw_rows
WITH relations(relation, parent_table) AS (VALUES
    ('orders.customer_id', 'raw_customers'),
    ('order_items.order_id', 'raw_orders'),
    ('order_items.product_id', 'raw_products'),
    ('user_activity.customer_id', 'raw_customers')),
children(relation, wanted) AS (
    SELECT 'orders.customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'order_items.order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'order_items.product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'user_activity.customer_id', customer_id FROM raw_user_activity),
outcomes AS (
    SELECT relation, CASE
        WHEN wanted IS NULL THEN 'null'
        WHEN EXISTS (FROM ranked_raw_rows WHERE source_table = parent_table AND id = wanted) THEN 'verbatim'
        WHEN EXISTS (FROM ranked_raw_rows WHERE source_table = parent_table
            AND regexp_replace(id, '^(\d+)\.0+$', '\1') = regexp_replace(wanted, '^(\d+)\.0+$', '\1')) THEN 'repaired'
        ELSE 'unmatched' END AS outcome
    FROM children JOIN relations USING (relation))
SELECT relation, count(outcome) AS child_rows,
    count(*) FILTER (outcome = 'null') AS null_rows,
    count(*) FILTER (outcome = 'verbatim') AS verbatim_rows,
    count(*) FILTER (outcome = 'repaired') AS repaired_rows,
    count(*) FILTER (outcome = 'unmatched') AS unmatched_rows
FROM relations LEFT JOIN outcomes USING (relation)
GROUP BY relation
