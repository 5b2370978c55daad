-- What differs between each store's consecutive inventory days.
-- uses: inventory
WITH states AS (
    FROM inventory QUALIFY row_number() OVER (PARTITION BY store, run_date, variant_id ORDER BY old_price, quantity) = 1
), days AS (
    SELECT *, lag(run_date) OVER (PARTITION BY store ORDER BY run_date) AS prev_date
    FROM (SELECT DISTINCT store, run_date FROM inventory) QUALIFY prev_date IS NOT NULL
)
SELECT store, run_date, variant_id, prev_date,
       CASE WHEN was.store IS NULL THEN 'added' WHEN now.store IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       was.old_price AS prev_price, now.old_price AS price, was.quantity AS prev_quantity, now.quantity
FROM (FROM days JOIN states USING (store, run_date)) now
FULL JOIN (SELECT d.*, variant_id, old_price, quantity
           FROM days d JOIN states s ON s.store = d.store AND s.run_date = prev_date) was
     USING (store, run_date, prev_date, variant_id)
WHERE change_kind != 'changed' OR prev_price IS DISTINCT FROM price OR prev_quantity IS DISTINCT FROM now.quantity
