-- Each product's five most frequent partners.
-- uses: product_pairs
SELECT product_id, partner_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id))::INTEGER AS partner_rank,
    shared_orders, shared_orders / product_baskets AS confidence, confidence * all_baskets / partner_baskets AS lift
FROM product_pairs WHERE shared_orders >= 2
QUALIFY partner_rank <= 5
