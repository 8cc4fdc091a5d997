-- Every raw row of every feed: its id and values, whether it passes, and its place among the rows of its id.
SELECT 'raw_customers' AS source_table, customer_id AS id, _load_timestamp AS loaded_at,
    json_array(name, city, signup_date) AS state, name IS NOT NULL AS passes,
    row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, name DESC, city DESC, signup_date DESC) AS place
FROM raw_customers
UNION ALL
SELECT 'raw_products', product_id AS id, _load_timestamp AS loaded_at,
    json_array(product_name, category, price), coalesce(price > 0, false),
    row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, product_name DESC, category DESC, price DESC)
FROM raw_products
UNION ALL
SELECT 'raw_orders', order_id AS id, _load_timestamp AS loaded_at,
    json_array(customer_id, order_date, total_amount), coalesce(total_amount >= 0, false),
    row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, customer_id DESC, order_date DESC, total_amount DESC)
FROM raw_orders
UNION ALL
SELECT 'raw_order_items', order_item_id AS id, _load_timestamp AS loaded_at,
    json_array(order_id, product_id, quantity), coalesce(quantity > 0, false),
    row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, order_id DESC, product_id DESC, quantity DESC)
FROM raw_order_items
UNION ALL
SELECT 'raw_user_activity', activity_id AS id, _load_timestamp AS loaded_at,
    json_array(customer_id, activity_type, activity_time), activity_time IS NOT NULL,
    row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC, customer_id DESC, activity_type DESC, activity_time DESC)
FROM raw_user_activity
