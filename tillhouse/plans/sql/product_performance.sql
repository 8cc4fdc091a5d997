-- Sold products by revenue.
-- uses: sales_insights
SELECT * EXCLUDE (avg_revenue_per_day), rank() OVER ranking AS revenue_rank,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
    (sum(total_revenue) OVER ranking)::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM sales_insights WHERE total_revenue IS NOT NULL
WINDOW ranking AS (ORDER BY total_revenue DESC)
