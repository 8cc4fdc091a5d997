-- For several churn limits: the silences that outlasted it by 1 January 2025, and how many ended in an order.
-- uses: order_mart
WITH silences AS (
    SELECT customer_id, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
        coalesce(next_date, DATE '2025-01-01') - order_date AS silent_days
    FROM order_mart WHERE order_date <= '2025-01-01')
SELECT churn_days, count(silent_days) AS times_churned, count(next_date) AS times_returned,
    times_returned / nullif(times_churned, 0) AS return_rate
FROM unnest([15, 30, 45, 60, 90, 120, 180]) AS limits(churn_days)
LEFT JOIN silences ON silent_days > churn_days
GROUP BY churn_days
