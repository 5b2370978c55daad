-- Each store's ordered work of all days, one day after the other.
-- uses: daily_lists AS pending_updates, order_updates
SELECT o.store.code AS store, o.store.run_date AS run_date, o.* EXCLUDE (store, work_no),
       row_number() OVER (PARTITION BY o.store.code ORDER BY o.store.run_date, o.work_no) AS work_no
FROM order_updates o
