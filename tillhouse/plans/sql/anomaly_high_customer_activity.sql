-- Each customer's counts against the threshold of all customers.
-- uses: validate_orders, validate_user_activity
WITH counts AS (
    SELECT 'activities' AS measure, customer_id, count(*) AS n FROM validate_user_activity GROUP BY customer_id
    UNION ALL SELECT 'orders', customer_id, count(*) FROM validate_orders GROUP BY customer_id)
SELECT measure, customer_id, n AS metric_value,
    if(min(n) OVER peers = max(n) OVER peers, 1.5 * avg(n) OVER peers,
        avg(n) OVER peers + 2 * stddev_samp(n) OVER peers) AS threshold_value,
    if(n - threshold_value > 1e-6, 'YES', 'NO') AS anomaly_flag
FROM counts WHERE customer_id IS NOT NULL
WINDOW peers AS (PARTITION BY measure)
