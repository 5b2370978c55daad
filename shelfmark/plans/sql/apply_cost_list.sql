-- The variants after a bare list of costs.
-- uses: ascending_costs AS work, net_changes
SELECT store, product_id, variant_id, applied_rows, last_tier, old_price, old_quantity, new_price, new_quantity
FROM net_changes
