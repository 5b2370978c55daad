-- The latest cost of each store, book and condition.
-- uses: quotes
SELECT store, isbn10, item_condition, basic_price, run_date, crawl_time, min(run_date) OVER book AS first_date
FROM quotes WINDOW book AS (PARTITION BY store, isbn10, item_condition)
QUALIFY row_number() OVER (book ORDER BY run_date DESC, crawl_time DESC NULLS LAST, basic_price) = 1
