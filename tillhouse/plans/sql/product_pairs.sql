-- Every ordered pair of products that share a basket, with all the basket counts.
-- uses: fact_orders
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fact_orders WHERE product_id IS NOT NULL))
SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders, a.baskets AS product_baskets,
    b.baskets AS partner_baskets, (SELECT count(DISTINCT order_id) FROM members) AS all_baskets
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
