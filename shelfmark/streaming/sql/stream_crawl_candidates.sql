-- Every quote with each stocked variant of its book, marked up.
-- uses: sale_prices
SELECT store, run_date, product_id, variant_id, crawl_time, basic_price, old_price, quantity, new_price,
       (new_price - old_price)::DECIMAL(12,2) AS gap
FROM quotes
JOIN inventory USING (store, run_date, isbn10, item_condition)
JOIN (SELECT DISTINCT store, basic_price, new_price FROM sale_prices) USING (store, basic_price)
