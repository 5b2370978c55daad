-- The latest earlier cost of inventory that a day's crawl missed.
-- uses: unquoted_inventory
SELECT u.*, cost_date, last_cost, (u.run_date - cost_date)::INT AS age_days
FROM (SELECT DISTINCT store, run_date, variant_id, isbn10, item_condition FROM unquoted_inventory) u
ASOF LEFT JOIN (SELECT store, isbn10, item_condition, run_date AS cost_date, min(basic_price) AS last_cost
                FROM quotes WHERE basic_price > 0 GROUP BY ALL) q
  ON q.store = u.store AND q.isbn10 = u.isbn10 AND q.item_condition = u.item_condition AND cost_date < u.run_date
