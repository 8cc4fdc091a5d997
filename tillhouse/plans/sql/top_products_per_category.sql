-- The five best sellers per category and month.
-- uses: product_mart
SELECT date_trunc('month', sales_date)::DATE AS sales_month, category, product_id,
    sum(total_quantity_sold)::BIGINT AS units,
    (rank() OVER (PARTITION BY sales_month, category ORDER BY units DESC))::INTEGER AS units_rank
FROM product_mart WHERE sales_date IS NOT NULL
GROUP BY sales_month, category, product_id
QUALIFY units_rank <= 5
