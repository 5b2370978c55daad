-- The pending list's distinct usable costs as work, from low to high.
SELECT *, row_number() OVER (ORDER BY basic_price, store, product_id, variant_id) AS work_no, NULL AS product_rank,
       CASE WHEN basic_price = 0 THEN 1 WHEN basic_price <= 100 THEN 2 WHEN basic_price <= 200 THEN 3 ELSE 4 END AS tier
FROM (SELECT DISTINCT store, product_id, variant_id, basic_price FROM pending_updates WHERE basic_price >= 0)
