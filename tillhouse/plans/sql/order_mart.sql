-- The fact rows that have a customer and a product.
-- uses: fact_orders
SELECT *, total_amount::DOUBLE / quantity AS price_per_unit
FROM fact_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
