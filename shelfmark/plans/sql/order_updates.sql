-- The distinct updates by tier, product and urgency.
-- uses: assign_tiers
WITH tiered AS (
    SELECT DISTINCT * FROM assign_tiers WHERE product_id IS NOT NULL AND variant_id IS NOT NULL AND tier IS NOT NULL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY store, tier ORDER BY urgency DESC, product_id) - 1 AS product_rank
    FROM (SELECT *, max(sort_value) OVER (PARTITION BY store, tier, product_id) AS urgency FROM tiered)
)
SELECT store,
       row_number() OVER (PARTITION BY store
                          ORDER BY tier, product_rank, sort_value DESC, variant_id, basic_price, quantity) AS work_no,
       tier, product_rank, product_id, variant_id, basic_price, sort_value, quantity
FROM ranked
