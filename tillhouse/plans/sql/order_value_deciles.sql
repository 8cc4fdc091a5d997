-- Every order's rank and tenth by amount.
-- uses: validate_orders
SELECT order_id, total_amount, row_number() OVER ranking AS amount_rank, (ntile(10) OVER ranking)::INTEGER AS decile
FROM validate_orders
WINDOW ranking AS (ORDER BY total_amount DESC, order_id)
