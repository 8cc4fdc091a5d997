-- Every day from the first order to the last.
-- uses: validate_orders
SELECT d::DATE AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
    quarter(d)::INTEGER AS quarter
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM validate_orders)
