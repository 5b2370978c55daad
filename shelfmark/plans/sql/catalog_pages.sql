-- The pages of every profiled store.
-- uses: product_pages
SELECT store, page, product_count, page_count, count(product_id)::INT AS page_size,
       min(product_id) AS first_id, max(product_id) AS last_id
FROM (SELECT *, unnest(range(1, page_count + 1))::INT AS page
      FROM (SELECT store, count(id) AS product_count, (count(id) // 250 + 1)::INT AS page_count
            FROM store_profiles LEFT JOIN catalog_products USING (store) GROUP BY store))
LEFT JOIN product_pages USING (store, page)
GROUP BY store, page, product_count, page_count
