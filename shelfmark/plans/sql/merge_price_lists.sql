-- The latest inventory file and the catalog, merged on all shared columns.
-- uses: inventory, variants
SELECT coalesce(i.store, v.store) AS store, coalesce(i.product_id, v.product_id) AS product_id,
       coalesce(i.variant_id, v.variant_id) AS variant_id, coalesce(old_price, price) AS price,
       coalesce(quantity, inventory_quantity) AS quantity, isbn10, sku,
       CASE WHEN i.store IS NULL THEN 'catalog' WHEN v.store IS NULL THEN 'inventory' ELSE 'both' END AS side
FROM (FROM inventory QUALIFY run_date = max(run_date) OVER (PARTITION BY store)) i
FULL JOIN variants v
  ON i.store = v.store AND i.product_id = v.product_id AND i.variant_id = v.variant_id
 AND old_price IS NOT DISTINCT FROM price AND quantity IS NOT DISTINCT FROM inventory_quantity
