-- One profile per customer.
-- uses: validate_customers, order_mart, order_anomalies
WITH flagged AS (
    SELECT customer_id, count(*) AS findings
    FROM order_anomalies JOIN (SELECT DISTINCT order_id, customer_id FROM order_mart) ON order_id = business_key
    GROUP BY customer_id)
SELECT customer_id, name, city, signup_date, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(total_amount)::DOUBLE, avg(sum(total_amount)) OVER ()) AS total_spent,
    coalesce(avg(total_amount), avg(avg(total_amount)) OVER ()) AS avg_order_value,
    coalesce(max(order_date), signup_date) AS last_order_date,
    coalesce(max(findings), 0) AS anomaly_count
FROM validate_customers LEFT JOIN order_mart USING (customer_id) LEFT JOIN flagged USING (customer_id)
GROUP BY customer_id, name, city, signup_date
