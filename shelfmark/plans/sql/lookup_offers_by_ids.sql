-- Fresh offers for the 'republish' requests.
-- uses: possible_offers, migrated_picks
SELECT o.store, o.product_id, o.variant_id, r.variant_id IS NOT NULL AS pinned, offer_id, title, description, mpn,
       isbn13,
       price, item_condition, availability, quantity, link, images, grams, brand
FROM (SELECT DISTINCT store, product_id, variant_id FROM edit_requests WHERE edit_kind = 'republish') r
JOIN migrated_picks p USING (store, product_id)
JOIN possible_offers o ON o.product_id = r.product_id AND o.variant_id = coalesce(r.variant_id, p.variant_id)
WHERE after_migration AND reject_reason IS DISTINCT FROM 'migration'
