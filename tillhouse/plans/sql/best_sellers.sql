-- The five products with the most units, and any that tie with them.
-- uses: fact_orders
SELECT product_id, sum(quantity) AS units FROM fact_orders
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY rank() OVER (ORDER BY units DESC) <= 5
