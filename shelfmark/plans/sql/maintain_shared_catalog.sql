-- The variants that are left after repricing and all edits, with their offers before and after.
-- uses: order_updates AS work, net_changes, publish_catalog, migrate_catalog, migrated_picks, placeholder_images
-- uses: delete_products
WITH requested AS (
    SELECT store, product_id, variant_id,
           last(price ORDER BY requested_at, edit_id) FILTER (price IS NOT NULL) AS set_price,
           last(quantity ORDER BY requested_at, edit_id) FILTER (quantity IS NOT NULL) AS set_quantity
    FROM edit_requests WHERE edit_kind = 'set_variant' GROUP BY ALL
), edited AS (
    SELECT store, product_id, variant_id, migrated IS TRUE AS migrated, if(migrated, new_handle, handle) AS handle,
           if(migrated, new_title, p.title) AS title, if(migrated, new_sku, sku) AS sku,
           coalesce(set_price, new_price, price) AS price,
           coalesce(set_quantity, new_quantity, inventory_quantity) AS quantity, images, variant_no, page
    FROM (SELECT *, (row_number() OVER (PARTITION BY store ORDER BY product_id) + 249) // 250 AS page
          FROM delete_products) p
    JOIN placeholder_images USING (store, product_id)
    JOIN variants USING (store, product_id)
    LEFT JOIN (FROM migrate_catalog SEMI JOIN (FROM store_profiles WHERE NOT variant_grain) USING (store))
        USING (store, product_id, variant_id)
    LEFT JOIN net_changes USING (store, product_id, variant_id)
    LEFT JOIN requested USING (store, product_id, variant_id)
), judged AS (
    SELECT edited.*, link_prefix,
           variant_grain OR (NOT variant_grain AND coalesce(reject_reason, 'no_price') = 'no_price' AND price != 0
               AND count(price) OVER product = 2
               AND row_number() OVER (product ORDER BY price = 0, price, variant_no) = 1) AS offered
    FROM edited
    LEFT JOIN store_profiles USING (store)
    LEFT JOIN (SELECT product_id, reject_reason FROM migrated_picks) USING (product_id)
    WINDOW product AS (PARTITION BY product_id)
)
SELECT j.* EXCLUDE (variant_no, page, link_prefix, offered), o.price AS first_price, o.link AS first_link,
       if(offered, j.price, NULL) AS last_price,
       if(offered, link_prefix || handle || '?variant=' || variant_id, NULL) AS last_link,
       if(offered, j.page, NULL)::INT AS last_page
FROM judged j LEFT JOIN publish_catalog o USING (variant_id)
