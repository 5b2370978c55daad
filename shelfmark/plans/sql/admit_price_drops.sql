-- Price drops ranked against a budget of three fifths of the day's rows.
-- uses: sale_prices
SELECT store, run_date,
       row_number() OVER (PARTITION BY store, run_date
                          ORDER BY basic_price DESC, product_id, variant_id, old_price, quantity) AS drop_rank,
       product_id, variant_id, basic_price, gap, quantity, room, drop_rank <= room AS admitted
FROM sale_prices
JOIN (SELECT store, run_date,
             greatest(0, 3 * count(*) // 5 - count(*) FILTER (gap > 2)
                         - count(*) FILTER (basic_price > 0 AND gap BETWEEN -8 AND 2 AND quantity = 0)
                         - count(*) FILTER (coalesce(basic_price, 0) = 0 AND quantity > 0)) AS room
      FROM sale_prices GROUP BY ALL) USING (store, run_date)
WHERE gap < -8
