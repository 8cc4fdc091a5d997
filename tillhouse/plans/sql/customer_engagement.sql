-- Every customer's activity and status.
-- uses: validate_customers, validate_orders, validate_user_activity
WITH active AS (
    SELECT customer_id, count(activity_id) AS activity_count, count(DISTINCT activity_time::DATE) AS active_days,
        max(activity_time) AS last_activity_time,
        first(activity_type ORDER BY activity_time DESC, activity_id DESC) AS last_activity_type
    FROM validate_customers LEFT JOIN validate_user_activity USING (customer_id)
    GROUP BY customer_id),
buying AS (SELECT customer_id, max(order_date) AS last_order_date FROM validate_orders GROUP BY customer_id)
SELECT *, CASE WHEN last_order_date >= '2024-12-02' THEN 'BUYING'
    WHEN last_activity_time >= '2024-12-02' THEN 'BROWSING' ELSE 'DORMANT' END AS status
FROM active LEFT JOIN buying USING (customer_id)
