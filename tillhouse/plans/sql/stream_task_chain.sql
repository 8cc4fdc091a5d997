-- The fact over every id's first passing row, with the three anomaly rules.
-- uses: stream_validate_orders, stream_product_upsert
WITH passing_items AS (
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    QUALIFY quantity > 0 AND 1 = row_number() OVER (
        PARTITION BY order_item_id, _load_timestamp ORDER BY order_id DESC, product_id DESC, quantity DESC)),
items AS (FROM passing_items QUALIFY _load_timestamp = min(_load_timestamp) OVER (PARTITION BY order_item_id))
SELECT order_id, order_item_id,
    if(customer_id IN (SELECT customer_id FROM raw_customers WHERE name IS NOT NULL), customer_id, NULL) AS customer_id,
    if(product_id IN (SELECT product_id FROM stream_product_upsert), product_id, NULL) AS product_id,
    order_date, quantity, total_amount,
    total_amount > if(min(total_amount) OVER () = max(total_amount) OVER (), 1.5 * avg(total_amount) OVER (),
        avg(total_amount) OVER () + 2 * stddev_samp(total_amount) OVER ()) AS high_order_value,
    coalesce(quantity > if(min(quantity) OVER () = max(quantity) OVER (), 2 * avg(quantity) OVER (),
        avg(quantity) OVER () + 2 * stddev_samp(quantity) OVER ()), false) AS high_quantity,
    row_number() OVER (ORDER BY total_amount DESC, order_id, order_item_id)
        <= ceil(count(*) OVER () / 10) AS top_10_percent
FROM stream_validate_orders LEFT JOIN items USING (order_id)
