-- The part number that the feed shows for each variant.
-- uses: verify_mpns
SELECT store, product_id, variant_id, sku,
       CASE WHEN len(string_split(sku, '-')) = 1 THEN sku
            WHEN NOT sku_check THEN mpn_prefix || code
            WHEN len(string_split(sku, '-')) = 3 THEN if(verdict = 'match', mpn_prefix || code, sku)
            ELSE code END AS mpn
FROM variants JOIN verify_mpns USING (store, product_id, variant_id) JOIN store_profiles USING (store)
