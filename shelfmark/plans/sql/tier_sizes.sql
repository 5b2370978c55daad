-- Each store's work by tier.
-- uses: order_updates
SELECT store, tier, count(work_no) AS row_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT variant_id) AS variant_count,
       count(DISTINCT product_id) FILTER (n = 1) AS single_products,
       count(DISTINCT product_id) FILTER (n = 2) AS pair_products,
       count(DISTINCT product_id) FILTER (n > 2) AS larger_products
FROM (SELECT store, unnest(range(-1, 6))::INT AS tier FROM (SELECT DISTINCT store FROM pending_updates))
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY store, tier, product_id) AS n FROM order_updates) USING (store, tier)
GROUP BY ALL
