-- Orders, buyers and revenue per calendar period, beside the period before.
-- uses: order_mart
WITH spread AS (
    SELECT DISTINCT order_id, customer_id, order_date, total_amount,
        unnest(['day', 'month', 'quarter', 'year']) AS grain
    FROM order_mart),
periods AS (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count, sum(total_amount) AS revenue
    FROM spread GROUP BY ALL)
SELECT p.*, if(p.period_start IS NULL, NULL, coalesce(earlier.revenue, 0)) AS previous_revenue
FROM periods p
LEFT JOIN periods earlier ON earlier.grain = p.grain AND earlier.period_start = date_trunc(p.grain, p.period_start - 1)
