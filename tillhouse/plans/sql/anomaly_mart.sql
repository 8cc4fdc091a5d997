-- The anomaly log with its indicator, without ids.
-- uses: order_anomalies
SELECT *, (anomaly_flag = 'YES')::INTEGER AS anomaly_indicator FROM order_anomalies
