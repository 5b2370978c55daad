-- All plans as update lists, with a pair of store and day in place of the store.
-- uses: plan_repricing
SELECT * EXCLUDE (run_date, reason) REPLACE ({'code': store, 'run_date': run_date} AS store) FROM plan_repricing
