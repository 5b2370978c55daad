-- Variants without a current price fill what is left of 98% of the day's rows.
-- uses: sale_prices
SELECT store, run_date, product_id, variant_id, basic_price, old_price,
       if(old_price IS NULL, coalesce(quantity, 3), quantity) AS quantity, if(old_price IS NULL, n, NULL) AS fill_rank
FROM (SELECT *, 98 * count(*) OVER days // 100 - count(old_price) OVER days AS room,
             row_number() OVER (PARTITION BY store, run_date, old_price IS NULL
                                ORDER BY basic_price, product_id, variant_id, quantity) AS n
      FROM sale_prices WINDOW days AS (PARTITION BY store, run_date))
WHERE old_price IS NOT NULL OR n <= room
