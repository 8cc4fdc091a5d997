-- Size, spend and churn of each segment.
-- uses: customer_segmentation, churn_customers
SELECT value_segment, frequency_segment, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER () AS customer_share,
    count(*) FILTER (total_orders = 0) AS without_orders, sum(total_spent) AS total_spent,
    count(*) FILTER (churn_status = 'CHURNED') AS churned_count
FROM customer_segmentation JOIN churn_customers USING (customer_id)
GROUP BY value_segment, frequency_segment
