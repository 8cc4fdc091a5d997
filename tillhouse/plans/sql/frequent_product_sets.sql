-- The sets in at least ten baskets, grown in text order within each basket that holds them.
-- uses: fact_orders
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM fact_orders WHERE product_id IS NOT NULL),
held(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) AS grown
    FROM held JOIN members USING (order_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM held WHERE len(product_ids) >= 2
GROUP BY product_ids
