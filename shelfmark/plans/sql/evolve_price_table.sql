-- Daily prices, with quantities on the newest day only.
-- uses: inventory
SELECT store, run_date, product_id, variant_id, old_price,
       if(run_date = (SELECT max(run_date) FROM inventory), quantity, NULL) AS quantity
FROM inventory
