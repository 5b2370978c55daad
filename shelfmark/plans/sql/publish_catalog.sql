-- Every offer with its place in a full publication.
-- uses: offer_documents, product_pages
SELECT store, feed_id, page, (n // 250)::INT AS request_no, (n % 250)::INT AS batch_id, merchant_id, variant_id, price,
       availability, item_condition, link, image_link, shipping_label
FROM (SELECT *, row_number() OVER (PARTITION BY store, page ORDER BY product_id, variant_no) - 1 AS n
      FROM offers JOIN product_pages USING (store, product_id))
JOIN offer_documents USING (store, offer_id)
JOIN store_profiles USING (store)
