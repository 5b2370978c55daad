-- Every inventory row with each quote for its book.
-- uses: quotes, inventory
SELECT store, run_date, product_id, variant_id, basic_price, old_price, quantity
FROM inventory LEFT JOIN quotes USING (store, run_date, isbn10, item_condition)
