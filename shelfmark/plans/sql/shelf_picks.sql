-- The variant that would stand for each product of a profiled store, as the catalog stands.
-- uses: sku_status
SELECT store, id AS product_id, reject_reason, pick.id AS variant_id, pick.price, pick.inventory_quantity AS quantity
FROM (SELECT p.*, variants[1].price AS one, variants[2].price AS two,
             CASE WHEN len(variants) != 2 THEN 'variant_count' WHEN status != 1 THEN 'sku'
                  WHEN one IS NULL OR two IS NULL OR (one = 0 AND two = 0) THEN 'no_price' END AS reject_reason,
             if(reject_reason IS NULL, variants[if(one = 0 OR (two != 0 AND two < one), 2, 1)], NULL) AS pick
      FROM catalog_products p
      JOIN store_profiles USING (store)
      LEFT JOIN sku_status s ON s.variant_id = p.variants[1].id)
