-- Sales per product and day.
-- uses: validate_products, fact_orders
SELECT product_id, product_name, category, order_date AS sales_date, count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue
FROM validate_products LEFT JOIN fact_orders USING (product_id)
GROUP BY ALL
