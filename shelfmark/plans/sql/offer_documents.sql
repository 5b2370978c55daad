-- The feed's JSON document for every offer.
-- uses: offers
SELECT store, offer_id, images[1] AS image_link, if(len(images) > 1, images[2:10], NULL) AS additional_image_links,
       if(free_shipping, 'Free Shipping', 'standard shipping') AS shipping_label,
       nullif(o.product_type, '') AS product_type, (SELECT count(*) FROM tax_rates)::INT AS tax_count,
       concat('{"offerId":', to_json(offer_id), ',"title":', to_json(title), ',"brand":', to_json(o.brand),
              ',"description":', to_json(description), ',"link":', to_json(link),
              ',"availability":', to_json(availability), ',"mpn":' || to_json(mpn), ',"condition":',
              to_json(item_condition),
              ',"contentLanguage":"en","targetCountry":"US","channel":"online"',
              ',"price":{', '"value":' || price || ',', '"currency":"USD"}',
              ',"shippingWeight":{', '"value":' || grams || ',', '"unit":"grams"}',
              ',"shippingLabel":', to_json(shipping_label), ',"imageLink":' || to_json(image_link),
              ',"additionalImageLinks":' || to_json(additional_image_links),
              ',"productType":' || to_json(nullif(o.product_type, '')), ',"taxes":[',
              (SELECT string_agg(concat('{"country":', to_json(country), ',"taxShip":', tax_ship, ',"rate":', rate,
                                        ',"region":' || to_json(region_code), '}'), ',' ORDER BY seq) FROM tax_rates),
              ']}') AS document
FROM offers o JOIN store_profiles USING (store)
