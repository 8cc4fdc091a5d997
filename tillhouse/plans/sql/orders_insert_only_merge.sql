-- Each order as the first of two runs that accepted it stored it.
WITH accepted AS (
    SELECT *, if(_load_timestamp < '2024-07-01', 1, 2) AS run_no FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY total_amount >= 0 AND 1 = row_number() OVER (PARTITION BY order_id, run_no
        ORDER BY _load_timestamp DESC, customer_id DESC, order_date DESC, total_amount DESC))
SELECT * FROM accepted QUALIFY run_no = min(run_no) OVER (PARTITION BY order_id)
