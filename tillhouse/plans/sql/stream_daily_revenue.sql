-- Revenue per order date of the orders that count in the end.
-- uses: validate_orders
SELECT order_date, count(*) AS order_count, sum(total_amount) AS revenue, avg(total_amount) AS avg_order_value
FROM validate_orders
GROUP BY order_date
