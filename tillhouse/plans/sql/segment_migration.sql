-- Customers by their value segment on 1 January 2024 and on 1 January 2025.
-- uses: order_mart
WITH spend AS (
    SELECT sum(total_amount) FILTER (order_date <= '2024-01-01') AS earlier, sum(total_amount) AS later
    FROM order_mart WHERE order_date <= '2025-01-01'
    GROUP BY customer_id)
SELECT CASE WHEN earlier IS NULL THEN 'NO ORDERS' WHEN earlier < 5000 THEN 'LOW VALUE'
        WHEN earlier <= 10000 THEN 'MEDIUM VALUE' ELSE 'HIGH VALUE' END AS from_segment,
    CASE WHEN later < 5000 THEN 'LOW VALUE' WHEN later <= 10000 THEN 'MEDIUM VALUE' ELSE 'HIGH VALUE' END AS to_segment,
    count(*) AS customer_count, sum(later - coalesce(earlier, 0)) AS added_spend
FROM spend
GROUP BY ALL
