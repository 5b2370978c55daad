-- Mid-priced books that are sold out or priced a tenth of their cost too low.
-- uses: sale_prices
SELECT store, run_date, product_id, variant_id, basic_price, gap, quantity
FROM sale_prices
WHERE basic_price BETWEEN 5 AND 150 AND (gap > basic_price * 0.1 OR quantity = 0)
