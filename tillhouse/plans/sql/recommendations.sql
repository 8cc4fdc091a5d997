-- Every customer with every best seller, less what they have bought.
-- uses: validate_customers, best_sellers, order_mart
SELECT customer_id, unnest((SELECT list(product_id) FROM best_sellers)) AS recommended_product FROM validate_customers
EXCEPT
SELECT customer_id, product_id FROM order_mart
