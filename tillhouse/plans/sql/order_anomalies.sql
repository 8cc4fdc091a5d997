-- The anomaly log of one run over the fact, without its ids.
-- uses: fact_orders
WITH measures AS (
    SELECT 'HIGH_ORDER_VALUE' AS anomaly_type, 'Order value anomaly' AS anomaly_reason, order_id, order_item_id,
        total_amount::DECIMAL(38, 2) AS metric_value, 1.5 AS factor
    FROM fact_orders
    UNION ALL
    SELECT 'HIGH_QUANTITY', 'Quantity anomaly', order_id, order_item_id, quantity, 2 FROM fact_orders),
hits AS (
    SELECT * EXCLUDE (factor), if(min(metric_value) OVER rule = max(metric_value) OVER rule,
        factor * avg(metric_value) OVER rule,
        avg(metric_value) OVER rule + 2 * stddev_samp(metric_value) OVER rule) AS threshold_value
    FROM measures
    WINDOW rule AS (PARTITION BY anomaly_type)
    QUALIFY metric_value > threshold_value
    UNION ALL
    SELECT 'TOP_10_PERCENT_ORDERS', 'Top 10% highest orders', order_id, order_item_id, total_amount, NULL
    FROM fact_orders
    QUALIFY row_number() OVER (ORDER BY total_amount DESC, order_id, order_item_id) <= ceil(count(*) OVER () / 10))
SELECT anomaly_type, order_id AS business_key, order_item_id, metric_value, threshold_value, 'YES' AS anomaly_flag,
    anomaly_reason, TIMESTAMP '2025-01-01' AS detected_at
FROM hits
