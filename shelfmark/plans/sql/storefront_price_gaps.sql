-- The latest day's marked-up costs against the catalog's prices.
-- uses: sale_prices, latest_days, variants
SELECT DISTINCT store, run_date, product_id, variant_id, basic_price, price AS old_price,
       inventory_quantity AS quantity, new_price, (new_price - price)::DECIMAL(12,2) AS gap
FROM sale_prices JOIN latest_days USING (store, run_date) LEFT JOIN variants USING (store, product_id, variant_id)
