-- Quotes more than five times off their book's lower median.
-- uses: quotes
SELECT DISTINCT store, run_date, isbn10, item_condition, basic_price, median_cost, quote_count,
       CASE WHEN basic_price > 5 * median_cost THEN 'high' WHEN 5 * basic_price < median_cost
           THEN 'low' END AS direction
FROM quotes
JOIN (SELECT isbn10, item_condition, count(*) AS quote_count,
             list(basic_price ORDER BY basic_price)[(count(*) + 1) // 2] AS median_cost
      FROM quotes WHERE basic_price > 0 GROUP BY ALL) USING (isbn10, item_condition)
WHERE basic_price > 0 AND quote_count >= 5 AND direction IS NOT NULL
