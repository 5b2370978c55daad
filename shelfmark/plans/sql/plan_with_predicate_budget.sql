-- Each store's daily updates under a predicate, with a budget of 98% of its rows and at most 50,000.
-- uses: sale_prices
WITH budgeted AS (
    SELECT *, if(old_price IS NULL, coalesce(quantity, 3), quantity) AS stock,
           least(50000, (count(basic_price) OVER day + count_if(coalesce(basic_price, 0) = 0) OVER day) * 98 // 100)
               AS budget
    FROM sale_prices WINDOW day AS (PARTITION BY store, run_date)
), unpriced AS (
    FROM budgeted WHERE coalesce(basic_price, 0) = 0
    QUALIFY old_price IS NOT NULL
         OR row_number() OVER (PARTITION BY store, run_date
                               ORDER BY old_price IS NULL, basic_price, product_id, variant_id, quantity) <= budget
), priced AS (
    FROM budgeted LEFT JOIN (SELECT store, run_date, count(*) AS spent FROM unpriced GROUP BY ALL)
        USING (store, run_date)
    WHERE basic_price IS NOT NULL
    QUALIFY old_price IS NOT NULL
         OR row_number() OVER (PARTITION BY store, run_date
                               ORDER BY old_price IS NULL, basic_price, product_id, variant_id, quantity)
            <= budget - coalesce(spent, 0)
)
SELECT store, run_date, product_id, variant_id, basic_price, old_price AS sort_value, NULL::INT AS quantity,
       'unpriced' AS reason
FROM unpriced WHERE stock > 0
UNION
SELECT store, run_date, product_id, variant_id, basic_price, gap, stock, 'match'
FROM priced WHERE basic_price > 0 AND (gap * 10 > basic_price OR (gap IS NULL AND stock > 0))
