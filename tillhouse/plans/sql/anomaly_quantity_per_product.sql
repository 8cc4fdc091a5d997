-- Each product's quantity threshold and how many items exceed it.
-- uses: validate_order_items
WITH usual AS (
    SELECT product_id, count(*) AS item_rows, avg(quantity) AS mean_quantity,
        count(DISTINCT quantity) = 1 AS used_fallback,
        if(used_fallback, 2 * mean_quantity, mean_quantity + 2 * stddev_samp(quantity)) AS threshold_value
    FROM validate_order_items GROUP BY product_id)
SELECT product_id, item_rows, mean_quantity, threshold_value, used_fallback,
    count(*) FILTER (quantity - threshold_value > 1e-6) AS flagged_rows
FROM usual JOIN validate_order_items USING (product_id)
GROUP BY ALL
