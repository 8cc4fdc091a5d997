-- Every customer's status on the first of each month, counted.
-- uses: validate_customers, order_mart
WITH checks AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS check_date),
asked AS (
    SELECT customer_id, signup_date, unnest((SELECT list(check_date) FROM checks)) AS check_date
    FROM validate_customers),
states AS (
    SELECT a.customer_id, check_date,
        check_date - coalesce(max(order_date), if(signup_date <= check_date, signup_date, NULL)) > 30 AS churned
    FROM asked a LEFT JOIN order_mart o ON o.customer_id = a.customer_id AND order_date <= check_date
    GROUP BY a.customer_id, signup_date, check_date),
moves AS (SELECT *, lag(churned) OVER (PARTITION BY customer_id ORDER BY check_date) AS was_churned FROM states)
SELECT check_date, count(churned) AS customer_count, count(*) FILTER (churned) AS churned_count,
    count(*) FILTER (churned AND NOT was_churned) AS newly_churned,
    count(*) FILTER (was_churned AND NOT churned) AS reactivated
FROM checks LEFT JOIN moves USING (check_date)
WHERE check_date >= '2023-02-01'
GROUP BY check_date
