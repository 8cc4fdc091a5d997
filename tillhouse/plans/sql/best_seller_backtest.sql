-- The best sellers before 1 October 2024, the earlier buyers who lacked them, and how many then bought them.
-- uses: fact_orders, order_mart
WITH popular AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM fact_orders
    WHERE product_id IS NOT NULL AND order_date < '2024-10-01'
    GROUP BY product_id
    QUALIFY rank() OVER (ORDER BY units DESC) <= 5),
earlier AS (SELECT customer_id, product_id FROM order_mart WHERE order_date < '2024-10-01'),
later AS (SELECT DISTINCT customer_id, product_id, true AS took FROM order_mart WHERE order_date >= '2024-10-01'),
offers AS (
    SELECT customer_id, unnest((SELECT list(product_id) FROM popular)) AS product_id FROM earlier EXCEPT FROM earlier)
SELECT product_id, units, count(customer_id) AS offered_to, count(took) AS bought_by,
    bought_by / nullif(offered_to, 0) AS hit_rate
FROM popular LEFT JOIN offers USING (product_id) LEFT JOIN later USING (customer_id, product_id)
GROUP BY product_id, units
