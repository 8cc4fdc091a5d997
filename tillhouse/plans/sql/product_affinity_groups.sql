-- Each product with the smallest id that reaches it along links.
-- uses: validate_products, product_pairs
WITH RECURSIVE links AS MATERIALIZED (
    FROM product_pairs
    WHERE shared_orders >= 5 AND shared_orders * all_baskets >= 3 * product_baskets * partner_baskets),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM validate_products
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY product_id
