-- Each variant that a table named "work" reaches, before and after.
-- uses: replayed_work
SELECT store, product_id, variant_id, price AS old_price, inventory_quantity AS old_quantity,
       last(new_price ORDER BY work_no) AS new_price, last(new_quantity ORDER BY work_no) AS new_quantity,
       count(*) AS applied_rows, max(tier) AS last_tier
FROM replayed_work JOIN variants USING (store, product_id, variant_id)
WHERE outcome NOT IN ('skipped', 'unknown')
GROUP BY store, product_id, variant_id, price, inventory_quantity
