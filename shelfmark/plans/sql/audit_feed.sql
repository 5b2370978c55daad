-- Offers with a GTIN or without a brand.
-- uses: published
SELECT store, feed_id, string_split(feed_id, ':')[-1] AS offer_id, coalesce(gtin, '') != '' AS has_gtin,
       coalesce(brand, '') = '' AS lacks_brand, brand, gtin, mpn, link
FROM published WHERE has_gtin OR lacks_brand
