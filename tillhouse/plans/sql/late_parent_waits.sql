-- Accepted rows by how long after them their parent was accepted.
-- uses: ranked_raw_rows
WITH passing AS (
    FROM ranked_raw_rows WHERE id IS NOT NULL
    QUALIFY passes AND place = min(place) OVER (PARTITION BY source_table, id, loaded_at)),
accepted AS (FROM passing QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY source_table, id)),
relations(relation, source_table, attribute, parent_table) AS (VALUES
    ('orders.customer_id', 'raw_orders', 0, 'raw_customers'),
    ('order_items.order_id', 'raw_order_items', 0, 'raw_orders'),
    ('order_items.product_id', 'raw_order_items', 1, 'raw_products'),
    ('user_activity.customer_id', 'raw_user_activity', 0, 'raw_customers')),
children AS (SELECT *, state ->> attribute AS wanted FROM accepted JOIN relations USING (source_table))
SELECT relation,
    CASE WHEN p.id IS NULL THEN 'STILL_MISSING'
        WHEN p.loaded_at <= c.loaded_at THEN 'NONE'
        WHEN p.loaded_at <= c.loaded_at + INTERVAL 1 HOUR THEN 'UP_TO_AN_HOUR'
        WHEN p.loaded_at <= c.loaded_at + INTERVAL 1 DAY THEN 'UP_TO_A_DAY'
        WHEN p.loaded_at <= c.loaded_at + INTERVAL 7 DAY THEN 'UP_TO_A_WEEK' ELSE 'LONGER' END AS wait,
    count(*) AS child_rows, count(*) / sum(count(*)) OVER (PARTITION BY relation) AS row_share
FROM children c LEFT JOIN accepted p ON p.source_table = parent_table AND p.id = wanted
WHERE wanted IS NOT NULL
GROUP BY relation, wait
