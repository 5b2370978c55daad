-- The variant that would stand for each product of a profiled store after migration.
-- uses: shelf_picks, migrate_catalog
SELECT store, product_id, reject_reason, variant_id FROM shelf_picks ANTI JOIN migrate_catalog USING (product_id)
UNION ALL
SELECT store, product_id,
       CASE WHEN NOT bool_and(migrated) THEN 'migration'
            WHEN first(string_split(new_sku, '-')[1] != sku_prefix ORDER BY variant_no) THEN 'sku'
            WHEN count(price) < 2 OR bool_and(price = 0) THEN 'no_price' END AS reason,
       if(reason IS NULL, first(variant_id ORDER BY price = 0, price, variant_no), NULL)
FROM migrate_catalog JOIN variants USING (store, product_id, variant_id) JOIN store_profiles USING (store)
GROUP BY store, product_id
