-- The accepted orders above the threshold of all earlier load days.
-- uses: stream_validate_orders
SELECT order_id, _load_timestamp::DATE AS load_date, total_amount, count(*) OVER baseline AS baseline_orders,
    if(min(total_amount) OVER baseline = max(total_amount) OVER baseline, 1.5 * avg(total_amount) OVER baseline,
        avg(total_amount) OVER baseline + 2 * stddev_samp(total_amount) OVER baseline) AS threshold_value
FROM stream_validate_orders
WINDOW baseline AS (
    ORDER BY _load_timestamp::DATE - DATE '1970-01-01' RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY total_amount - threshold_value > 1e-6
