-- Each product's variants and costs within a tier, in parts of 250.
-- uses: order_updates
SELECT store, tier, product_rank, product_id, n // 250 AS part,
       list(variant_id ORDER BY n) AS variant_ids, list(basic_price ORDER BY n) AS costs
FROM (SELECT *, row_number() OVER (PARTITION BY store, tier, product_id ORDER BY work_no) - 1 AS n FROM order_updates)
GROUP BY store, tier, product_rank, product_id, part
