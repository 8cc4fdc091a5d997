-- Findings per rule and order month.
-- uses: validate_orders, order_anomalies
WITH dated AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS order_month,
        count(*) OVER (PARTITION BY order_month) AS month_orders
    FROM validate_orders)
SELECT anomaly_type, order_month, count(*) AS anomaly_count, count(DISTINCT order_id) AS flagged_orders,
    flagged_orders / max(month_orders) AS flagged_share, max(metric_value) AS max_metric
FROM order_anomalies JOIN dated ON order_id = business_key
GROUP BY anomaly_type, order_month
