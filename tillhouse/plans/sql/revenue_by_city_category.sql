-- Order totals shared among their items, by city and category.
-- uses: validate_customers, validate_products, order_mart
WITH shares AS (
    SELECT order_id, city, category, quantity, quantity * price::DOUBLE AS weight,
        total_amount * weight / sum(weight) OVER (PARTITION BY order_id) AS part
    FROM order_mart JOIN validate_products USING (product_id) JOIN validate_customers USING (customer_id))
SELECT CASE grouping(city, category) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' WHEN 2 THEN 'category'
        ELSE 'total' END AS breakdown,
    city, category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(part) AS revenue
FROM shares
GROUP BY CUBE (city, category)
HAVING count(*) > 0
