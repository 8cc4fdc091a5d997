-- The orders above the threshold of their customer's earlier days.
-- uses: validate_orders
SELECT order_id, customer_id, order_date, total_amount, count(*) OVER history AS prior_orders,
    if(min(total_amount) OVER history = max(total_amount) OVER history, 1.5 * avg(total_amount) OVER history,
        avg(total_amount) OVER history + 2 * stddev_samp(total_amount) OVER history) AS threshold_value
FROM validate_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date - DATE '1970-01-01'
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_orders >= 5 AND total_amount - threshold_value > 1e-6
