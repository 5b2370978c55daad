-- Each store's latest day with inventory.
-- uses: inventory
SELECT store, max(run_date) AS run_date FROM inventory GROUP BY store
