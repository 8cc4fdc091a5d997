-- Every customer's status on 1 January 2025.
-- uses: customer_360
SELECT customer_id, name, last_order_date, (DATE '2025-01-01' - last_order_date)::INTEGER AS days_inactive,
    if(days_inactive > 30, 'CHURNED', 'ACTIVE') AS churn_status
FROM customer_360
