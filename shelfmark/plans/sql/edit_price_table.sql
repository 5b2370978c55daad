-- The latest day's inventory after the 'set_variant' and 'delete_product' requests.
-- uses: latest_days
SELECT store, run_date, product_id, variant_id, coalesce(r.price, old_price) AS price,
       coalesce(r.quantity, i.quantity) AS quantity, isbn10, item_condition, updated_at
FROM (FROM inventory JOIN latest_days USING (store, run_date)
      ANTI JOIN (FROM edit_requests WHERE edit_kind = 'delete_product') USING (store, product_id)) i
LEFT JOIN (SELECT store, product_id, variant_id,
                  last(price ORDER BY requested_at, edit_id) FILTER (price IS NOT NULL) AS price,
                  last(quantity ORDER BY requested_at, edit_id) FILTER (quantity IS NOT NULL) AS quantity,
                  max(requested_at) AS updated_at
           FROM edit_requests e WHERE edit_kind = 'set_variant' AND (e.price IS NOT NULL OR e.quantity IS NOT NULL)
           GROUP BY ALL) r USING (store, product_id, variant_id)
