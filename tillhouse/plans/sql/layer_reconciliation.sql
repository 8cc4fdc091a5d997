-- Orders and money per layer and month.
-- uses: validate_orders, fact_orders, order_mart
SELECT stage, date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count, sum(total_amount) AS amount_sum
FROM (
    SELECT 'raw' AS stage, * FROM raw_orders
    UNION ALL BY NAME SELECT 'validated' AS stage, * FROM validate_orders
    UNION ALL BY NAME SELECT 'fact' AS stage, * FROM fact_orders
    UNION ALL BY NAME SELECT 'mart' AS stage, * FROM order_mart)
GROUP BY ALL
