-- Periods of constant cost.
-- uses: quotes
SELECT store, isbn10, item_condition, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY store, isbn10, item_condition ORDER BY min(run_date)) AS valid_to,
       cost AS basic_price, count(*) AS quoted_days
FROM (SELECT *, row_number() OVER (PARTITION BY store, isbn10, item_condition ORDER BY run_date)
                - row_number() OVER (PARTITION BY store, isbn10, item_condition, cost ORDER BY run_date) AS island
      FROM (SELECT store, isbn10, item_condition, run_date,
                   coalesce(min(basic_price) FILTER (basic_price > 0), 0) AS cost
            FROM quotes GROUP BY ALL))
GROUP BY store, isbn10, item_condition, cost, island
