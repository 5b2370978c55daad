-- The products' images after the 'placeholder' requests.
SELECT store, id AS product_id,
       if(placeholder_image IS NULL, [image.src FOR image IN p.images], [placeholder_image]) AS images,
       len(p.images)::INT AS old_image_count, placeholder_image IS NOT NULL AS replaced
FROM catalog_products p
LEFT JOIN (SELECT DISTINCT store, product_id AS id, placeholder_image
           FROM edit_requests JOIN store_profiles USING (store) WHERE edit_kind = 'placeholder') USING (store, id)
