-- Every customer's two segments.
-- uses: customer_360
SELECT customer_id, name, total_orders, total_spent,
    if(total_spent >= 5000, if(total_spent > 10000, 'HIGH VALUE', 'MEDIUM VALUE'), 'LOW VALUE') AS value_segment,
    if(total_orders >= 10, 'FREQUENT', 'OCCASIONAL') AS frequency_segment
FROM customer_360
