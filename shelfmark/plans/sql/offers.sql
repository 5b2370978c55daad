-- The offers of all stores with their feed ids.
-- uses: variant_feed, product_feed
SELECT o.*, 'online:en:US:' || offer_id AS feed_id, variant_no
FROM (FROM variant_feed UNION ALL BY NAME FROM product_feed) o JOIN variants USING (variant_id)
