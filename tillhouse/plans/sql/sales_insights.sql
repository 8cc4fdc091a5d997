-- Totals per product. All sales without a date count as one selling day.
-- uses: validate_products, fact_orders
SELECT product_id, product_name, category, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    total_revenue::DOUBLE / count(DISTINCT [order_date]) AS avg_revenue_per_day
FROM validate_products LEFT JOIN fact_orders USING (product_id)
GROUP BY product_id, product_name, category
