-- The versions in force at the start of eight quarters.
-- uses: dim_customers_history
SELECT as_of, customer_id, version_no, name, city, signup_date
FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) AS moments(as_of)
JOIN dim_customers_history ON effective_start <= as_of AND coalesce(effective_end > as_of, true)
