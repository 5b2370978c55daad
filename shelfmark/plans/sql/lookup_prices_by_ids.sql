-- Price updates for the 'sync_price' requests.
-- uses: shelf_picks
SELECT v.store, v.product_id, v.variant_id, r.variant_id IS NOT NULL AS pinned,
       'online:en:US:' || if(variant_grain, offer_prefix || v.product_id || '_' || v.variant_id, v.product_id::VARCHAR)
           AS feed_id,
       v.price, 'USD' AS currency, if(coalesce(inventory_quantity, 0) = 0, 'out of stock', 'in stock') AS availability
FROM (SELECT DISTINCT store, product_id, variant_id FROM edit_requests WHERE edit_kind = 'sync_price') r
JOIN store_profiles USING (store)
JOIN shelf_picks p USING (store, product_id)
JOIN variants v ON v.product_id = r.product_id AND v.variant_id = coalesce(r.variant_id, p.variant_id)
WHERE v.price IS NOT NULL
