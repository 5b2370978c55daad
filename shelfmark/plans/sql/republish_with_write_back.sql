-- Every variant after the products behind all outstanding offers were migrated, with the link that was sent for it.
-- uses: product_pages, page_resume_points, resume_publishing, lookup_offers_by_ids, reinsert_missing_offers
-- uses: migrate_catalog, variants
WITH whole_products AS (SELECT store FROM store_profiles WHERE NOT variant_grain),
visited AS (
    SELECT store, product_id FROM edit_requests WHERE edit_kind = 'republish'
    UNION
    SELECT store, product_id FROM reinsert_missing_offers JOIN whole_products USING (store) WHERE rebuilt
    UNION
    SELECT store, product_id
    FROM product_pages JOIN whole_products USING (store)
    LEFT JOIN (SELECT store, next_page, if(end_page < page_count, end_page, NULL) AS stop
               FROM page_log JOIN page_resume_points USING (store, run_id)
               QUALIFY row_number() OVER (PARTITION BY store ORDER BY run_id DESC, seq DESC) = 1) USING (store)
    WHERE page >= coalesce(next_page, 1) AND (stop IS NULL OR page <= stop)
), saved AS (
    FROM migrate_catalog SEMI JOIN visited USING (store, product_id) WHERE migrated
), used AS (
    SELECT variant_id FROM publish_catalog SEMI JOIN resume_publishing USING (store, feed_id)
    UNION SELECT variant_id FROM lookup_offers_by_ids
    UNION SELECT variant_id FROM reinsert_missing_offers WHERE rebuilt
)
SELECT p.store, p.id AS product_id, v.variant_id, m.migrated IS NOT NULL AS migrated,
       if(m.migrated, new_handle, p.handle) AS handle, if(m.migrated, new_title, p.title) AS title,
       if(m.migrated, new_sku, v.sku) AS sku,
       link_prefix || if(m.migrated, new_handle, p.handle) || '?variant=' || used.variant_id AS link
FROM variants v
JOIN catalog_products p ON p.id = v.product_id
LEFT JOIN store_profiles s ON s.store = p.store
LEFT JOIN saved m ON m.variant_id = v.variant_id
LEFT JOIN used ON used.variant_id = v.variant_id
