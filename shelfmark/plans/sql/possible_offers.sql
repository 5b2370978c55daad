-- The offer that each variant of a profiled store would give, before and after migration.
-- uses: migrate_catalog, verify_mpns
SELECT after_migration, variant_grain, variant_no, variant_title, store,
       if(variant_grain, offer_prefix || product_id || '_' || variant_id, product_id::VARCHAR) AS offer_id,
       product_id, variant_id, migrated, sku,
       CASE WHEN len(parts) = 1 THEN sku
            WHEN NOT sku_check THEN mpn_prefix || parts[-1]
            WHEN len(parts) = 3 THEN if(migrated OR verdict = 'match', mpn_prefix || parts[-1], sku)
            ELSE parts[-1] END AS mpn,
       isbn10, isbn13, price,
       if(variant_grain AND regexp_full_match(lower(string_split(variant_title, '/')[-1]),
           '[[:space:]]*used[[:space:]]*'),
          'used', 'new') AS item_condition,
       if(stock > 0, 'in stock', 'out of stock') AS availability, stock AS quantity, plain AS title,
       if(coalesce(body_html, '') = '', plain, regexp_replace(body_html, '[^[:ascii:]]', '', 'g')) AS description,
       [image.src FOR image IN pictures IF image.src != ''] AS images, grams,
       coalesce(round(grams::DECIMAL(20,0) * 0.00220462262185, 2)::DOUBLE, weight) AS weight_lb,
       link_prefix || slug || '?variant=' || variant_id AS link, vendor, product_type, tags, brand
FROM (SELECT v.* EXCLUDE (sku, title), v.title AS variant_title, s.* EXCLUDE (store), isbn10, isbn13, verdict,
             body_html, images AS pictures, vendor, product_type, tags,
             after_migration AND m.migrated IS TRUE AS changed, changed AS migrated,
             if(changed, new_sku, v.sku) AS final_sku, final_sku AS sku, string_split(final_sku, '-') AS parts,
             if(changed, new_handle, handle) AS slug,
             regexp_replace(coalesce(if(changed, new_title, p.title), ''), '[^[:ascii:]]', '', 'g') AS plain,
             if(variant_grain, coalesce(inventory_quantity, 0), 3) AS stock
      FROM (SELECT *, unnest([false, true]) AS after_migration FROM variants) v
      JOIN store_profiles s USING (store)
      JOIN normalize_isbns USING (variant_id)
      JOIN verify_mpns USING (variant_id)
      LEFT JOIN migrate_catalog m USING (variant_id)
      JOIN catalog_products p ON p.id = v.product_id)
