-- The ids whose latest row differs from their first accepted one.
-- uses: ranked_raw_rows
WITH attributes(source_table, names) AS (VALUES
    ('raw_customers', ['name', 'city', 'signup_date']),
    ('raw_products', ['product_name', 'category', 'price']),
    ('raw_orders', ['customer_id', 'order_date', 'total_amount']),
    ('raw_order_items', ['order_id', 'product_id', 'quantity']),
    ('raw_user_activity', ['customer_id', 'activity_type', 'activity_time'])),
passing AS (FROM ranked_raw_rows QUALIFY passes AND place = min(place) OVER (PARTITION BY source_table, id, loaded_at)),
accepted AS (FROM passing QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY source_table, id))
SELECT source_table, id AS business_key, a.loaded_at AS accepted_at, latest.loaded_at AS last_loaded,
    array_to_string([names[i + 1] FOR i IN range(3) IF (a.state -> i) <> (latest.state -> i)], ',') AS changed_columns,
    latest.passes AS still_valid
FROM accepted a
JOIN ranked_raw_rows latest USING (source_table, id)
JOIN attributes USING (source_table)
WHERE latest.place = 1 AND latest.state <> a.state
