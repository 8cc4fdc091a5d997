-- Each order with the last customer version that started by the end of its date.
-- uses: validate_orders, dim_customers_history
SELECT order_id, o.customer_id, order_date, total_amount, version_no, name, city
FROM validate_orders o
LEFT JOIN dim_customers_history h ON h.customer_id = o.customer_id AND effective_start::DATE <= order_date
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY version_no DESC)
