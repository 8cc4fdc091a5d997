-- Orders per customer and day.
-- uses: validate_customers, fact_orders
SELECT customer_id, name, city, order_date AS activity_date, count(DISTINCT order_id) AS total_orders,
    sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value
FROM validate_customers LEFT JOIN fact_orders USING (customer_id)
GROUP BY ALL
