-- The fact after two insert-only runs. Each validated row knows the run that let it in.
-- uses: ranked_raw_rows, orders_insert_only_merge
WITH accepted AS (
    SELECT source_table, id, if(loaded_at < '2024-07-01', 1, 2) AS run_no FROM ranked_raw_rows
    QUALIFY passes AND place = min(place) OVER (PARTITION BY source_table, id, run_no)),
customers AS (SELECT id, min(run_no) AS run_no FROM accepted WHERE source_table = 'raw_customers' GROUP BY id),
products AS (SELECT id, min(run_no) AS run_no FROM accepted WHERE source_table = 'raw_products' GROUP BY id),
accepted_items AS (
    SELECT *, if(_load_timestamp < '2024-07-01', 1, 2) AS run_no FROM raw_order_items
    WHERE order_item_id IS NOT NULL
    QUALIFY quantity > 0 AND 1 = row_number() OVER (PARTITION BY order_item_id, run_no
        ORDER BY _load_timestamp DESC, order_id DESC, product_id DESC, quantity DESC)),
items AS (FROM accepted_items QUALIFY run_no = min(run_no) OVER (PARTITION BY order_item_id))
SELECT order_id, order_item_id, c.id AS customer_id, p.id AS product_id, order_date, quantity, total_amount,
    CASE WHEN o.run_no = 2 OR i.run_no = 2 THEN 'ADDED' WHEN c.run_no = 2 OR p.run_no = 2 THEN 'REPAIRED'
        ELSE 'KEPT' END AS change_kind
FROM orders_insert_only_merge o
LEFT JOIN items i USING (order_id)
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN products p ON p.id = i.product_id
