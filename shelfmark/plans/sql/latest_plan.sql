-- Each store's plan for its latest day, as an update list.
-- uses: plan_repricing, latest_days
SELECT * EXCLUDE (run_date, reason) FROM plan_repricing JOIN latest_days USING (store, run_date)
