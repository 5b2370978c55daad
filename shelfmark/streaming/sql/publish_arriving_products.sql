-- What became of every product.
-- uses: offers
SELECT p.store, id AS product_id,
       CASE WHEN count(offer_id) > 0 THEN 'published' WHEN variant_grain IS NULL THEN 'store'
            WHEN variant_grain THEN 'variant_count' ELSE reject_reason END AS outcome,
       count(offer_id)::INT AS offer_count,
       coalesce(list(feed_id ORDER BY variant_no) FILTER (feed_id IS NOT NULL), []) AS feed_ids, min(price) AS low_price
FROM catalog_products p
LEFT JOIN store_profiles USING (store)
LEFT JOIN migrated_picks m ON m.product_id = id
LEFT JOIN offers o ON o.product_id = id
GROUP BY p.store, id, variant_grain, reject_reason
