-- The variants after the 'set_variant' requests.
-- uses: variants
SELECT store, product_id, variant_id,
       coalesce(last(r.price ORDER BY requested_at, edit_id) FILTER (r.price IS NOT NULL), v.price) AS price,
       coalesce(last(r.quantity ORDER BY requested_at, edit_id) FILTER (r.quantity IS NOT NULL), inventory_quantity)
           AS quantity,
       max(requested_at) FILTER (r.price IS NOT NULL OR r.quantity IS NOT NULL) AS updated_at
FROM variants v LEFT JOIN (FROM edit_requests WHERE edit_kind = 'set_variant') r USING (store, product_id, variant_id)
GROUP BY store, product_id, variant_id, v.price, inventory_quantity
