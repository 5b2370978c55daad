-- Each variant before and after every day that reaches it.
-- uses: work_of_all_days AS work, replayed_work, variants
SELECT store, run_date, product_id, variant_id, lag(new_price, 1, price) OVER earlier AS old_price,
       lag(new_quantity, 1, inventory_quantity) OVER earlier AS old_quantity,
       new_price, new_quantity, applied_rows, repriced_rows
FROM (SELECT store, run_date, product_id, variant_id, last(new_price ORDER BY work_no) AS new_price,
             last(new_quantity ORDER BY work_no) AS new_quantity, count(*) AS applied_rows,
             count(*) FILTER (outcome = 'repriced') AS repriced_rows
      FROM replayed_work JOIN (SELECT store, work_no, run_date FROM work) USING (store, work_no)
      WHERE outcome NOT IN ('skipped', 'unknown') GROUP BY ALL)
JOIN variants USING (store, product_id, variant_id)
WINDOW earlier AS (PARTITION BY variant_id ORDER BY run_date)
