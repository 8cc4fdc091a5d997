-- Buyers and revenue per signup month and months since.
-- uses: validate_customers, validate_orders
WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM validate_customers)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue, buyers / cohort_size AS retention
FROM members JOIN validate_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
