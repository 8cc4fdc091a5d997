-- Each order's row from the first load in which it passes.
WITH passing AS (
    FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY total_amount >= 0 AND 1 = row_number() OVER (
        PARTITION BY order_id, _load_timestamp ORDER BY customer_id DESC, order_date DESC, total_amount DESC))
SELECT * FROM passing QUALIFY _load_timestamp = min(_load_timestamp) OVER (PARTITION BY order_id)
