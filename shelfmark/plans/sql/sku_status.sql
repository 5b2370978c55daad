-- Every SKU as current (1), old-style (0) or foreign (-1).
-- uses: variants
SELECT store, product_id, variant_id, sku,
       CASE WHEN NOT sku_check THEN 1
            WHEN sku IS NULL OR string_split(sku, '-')[1] != sku_prefix THEN -1
            WHEN string_split(sku, '-')[-1][1] IN ('0', '1') THEN 1 ELSE 0 END AS status,
       bool_or(status = 0) OVER (PARTITION BY product_id) AS needs_migration
FROM variants JOIN store_profiles USING (store)
