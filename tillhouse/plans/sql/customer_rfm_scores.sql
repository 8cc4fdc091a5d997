-- Recency, frequency and spend, each scored by the customers who are strictly worse.
-- uses: validate_customers, validate_orders
WITH measures AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days, count(*) AS order_count,
        sum(total_amount) AS spend
    FROM validate_orders SEMI JOIN validate_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM measures
