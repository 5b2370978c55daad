-- Each store's daily inventory by state of its cost.
-- uses: prepare_prices
SELECT store, run_date, inventory_count, count(*) AS price_rows,
       count(*) FILTER (basic_price IS NULL) AS null_costs,
       count(*) FILTER (basic_price = 0) AS zero_costs,
       count(basic_price) AS priced_rows,
       count(*) FILTER (old_price IS NULL) AS missing_old_prices,
       count(DISTINCT variant_id) FILTER (basic_price IS NULL) AS unquoted_variants
FROM prepare_prices
JOIN (SELECT store, run_date, count(*) AS inventory_count FROM inventory GROUP BY ALL) USING (store, run_date)
GROUP BY ALL
