-- The page of every product.
SELECT store, id AS product_id, ((row_number() OVER (PARTITION BY store ORDER BY id) + 249) // 250)::INT AS page
FROM catalog_products
