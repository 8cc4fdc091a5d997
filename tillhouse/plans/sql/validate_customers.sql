-- The last-loaded row of each customer, if it has a name.
SELECT * FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY name IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY _load_timestamp DESC, name DESC, city DESC, signup_date DESC)
