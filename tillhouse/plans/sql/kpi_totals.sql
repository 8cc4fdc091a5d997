-- The headline figures.
-- uses: validate_customers, order_mart
SELECT sum(total_amount) AS total_revenue, count(*) AS total_orders,
    (SELECT count(*) FROM validate_customers) AS total_customers,
    count(DISTINCT customer_id) AS buying_customers, avg(total_amount) AS avg_order_value,
    (SELECT sum(total_amount) FROM order_mart) AS mart_row_revenue
FROM (SELECT DISTINCT order_id, customer_id, total_amount FROM order_mart)
