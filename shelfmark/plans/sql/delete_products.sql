-- The products that no 'delete_product' request names.
SELECT store, id AS product_id, title, handle, len(variants)::INT AS variant_count
FROM catalog_products p
WHERE NOT EXISTS (FROM edit_requests r WHERE edit_kind = 'delete_product' AND r.store = p.store AND r.product_id = p.id)
