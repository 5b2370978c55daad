-- The variants of products with an old-style SKU, after migration.
-- uses: sku_status, encode_mpns, clean_handles, enrich_titles
SELECT s.store, product_id, variant_id, migrated, if(migrated, h.new_handle, p.handle) AS new_handle,
       CASE WHEN NOT migrated THEN p.title
            WHEN ('0x' || md5('dated title:' || product_id)[:8])::BIGINT % 2 = 1 THEN dated_title
            ELSE plain_title END AS new_title,
       if(migrated, coalesce(array_to_string([part || '-' FOR part IN parts[:least(3, len(parts) - 1)]], ''), ''), NULL)
           AS sku_stem,
       if(migrated, sku_stem || mpn, sku) AS new_sku
FROM (SELECT s.*, mpn, string_split(s.sku, '-') AS parts,
             count(*) OVER product = 2
             AND bool_and(s.sku IS NOT NULL AND coalesce(title, '') != '' AND mpn IS NOT NULL) OVER product AS migrated
      FROM sku_status s JOIN variants USING (variant_id) LEFT JOIN encode_mpns USING (variant_id)
      WHERE needs_migration WINDOW product AS (PARTITION BY s.product_id)) s
JOIN clean_handles h USING (product_id)
JOIN enrich_titles USING (product_id)
JOIN catalog_products p ON p.id = product_id
