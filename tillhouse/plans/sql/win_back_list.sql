-- Valuable churned customers and what to offer them.
-- uses: customer_segmentation, churn_customers, recommendations, best_sellers
SELECT customer_id, s.name, value_segment, total_spent, days_inactive, product_id AS offer_product
FROM customer_segmentation s
JOIN churn_customers USING (customer_id)
LEFT JOIN recommendations USING (customer_id)
LEFT JOIN best_sellers ON product_id = recommended_product
WHERE churn_status = 'CHURNED' AND value_segment IN ('HIGH VALUE', 'MEDIUM VALUE') AND total_orders > 0
QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, product_id)
