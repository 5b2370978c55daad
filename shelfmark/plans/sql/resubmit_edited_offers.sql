-- The request entries of the offers that were extended or given a new image.
-- uses: extend_expiration, patch_feed_images, published
SELECT store, feed_id, (row_number() OVER queue - 1) // 250 AS request_no,
       ((row_number() OVER queue - 1) % 250)::INT AS batch_id, merchant_id, was_extended, e.expiration_date, patched,
       i.image_link,
       concat('{"offerId":', to_json(string_split(feed_id, ':')[-1]), ',"title":' || to_json(title),
              ',"brand":' || to_json(p.brand), ',"description":' || to_json(description), ',"link":' || to_json(link),
              ',"availability":' || to_json(availability), ',"mpn":' || to_json(mpn), ',"gtin":' || to_json(gtin),
              ',"condition":' || to_json(item_condition),
              ',"contentLanguage":"en","targetCountry":"US","channel":"online"',
              if(price IS NULL, '', ',"price":{'
                 || concat_ws(',', '"currency":' || to_json(price.currency), '"value":' || price.amount) || '}'),
              if(shipping_weight IS NULL, '', ',"shippingWeight":{'
                 || concat_ws(',', '"unit":' || to_json(shipping_weight.unit), '"value":' || shipping_weight.amount)
                 || '}'),
              ',"shippingLabel":' || to_json(shipping_label), ',"imageLink":' || to_json(i.image_link),
              ',"additionalImageLinks":' || to_json(p.additional_image_links),
              ',"productType":' || to_json(product_type), ',"expirationDate":' || to_json(e.expiration_date),
              ',"taxes":[',
              (SELECT string_agg(concat('{"country":', to_json(country), ',"taxShip":', tax_ship, ',"rate":', rate,
                                        ',"region":' || to_json(region_code), '}'), ',' ORDER BY seq) FROM tax_rates),
              ']}') AS document
FROM extend_expiration e
JOIN patch_feed_images i USING (store, feed_id)
JOIN published p USING (store, feed_id)
JOIN store_profiles USING (store)
WHERE was_extended OR patched
WINDOW queue AS (PARTITION BY store ORDER BY feed_id)
