-- Per day, the customers who reach each step after the one before.
-- uses: validate_orders, validate_user_activity
WITH browsing AS (
    SELECT customer_id, activity_time AS t, t::DATE AS activity_date, lower(trim(activity_type, ' ')) AS step,
        min(t) FILTER (step = 'browse') OVER (PARTITION BY customer_id, activity_date) AS browsed_at
    FROM validate_user_activity WHERE customer_id IS NOT NULL),
carting AS (
    SELECT *,
        min(t) FILTER (step = 'cart_add' AND t > browsed_at) OVER (PARTITION BY customer_id, activity_date) AS carted_at,
        EXISTS (FROM validate_orders o WHERE o.customer_id = b.customer_id AND order_date = activity_date) AS has_order
    FROM browsing b)
SELECT activity_date, count(DISTINCT customer_id) AS visitors,
    count(DISTINCT customer_id) FILTER (browsed_at IS NOT NULL) AS browsed,
    count(DISTINCT customer_id) FILTER (carted_at IS NOT NULL) AS carted,
    count(DISTINCT customer_id) FILTER (step = 'checkout' AND t > carted_at) AS checked_out,
    count(DISTINCT customer_id) FILTER (step = 'checkout' AND t > carted_at AND has_order) AS ordered
FROM carting
GROUP BY activity_date
