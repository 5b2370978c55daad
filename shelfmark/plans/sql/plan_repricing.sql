-- Each store's daily updates under a soft budget of 50,000.
-- uses: sale_prices
WITH unpriced AS (
    FROM sale_prices
    WHERE basic_price IS NULL OR basic_price = 0
    QUALIFY old_price IS NOT NULL
         OR row_number() OVER (PARTITION BY store, run_date
                               ORDER BY old_price IS NULL, basic_price, product_id, variant_id, quantity) <= 50000
), required AS (
    SELECT store, run_date, product_id, variant_id, basic_price, old_price AS sort_value, NULL::INT AS quantity,
           'unpriced' AS reason
    FROM unpriced u WHERE u.quantity > 0 OR (u.quantity IS NULL AND old_price IS NULL)
    UNION ALL
    SELECT store, run_date, product_id, variant_id, basic_price, gap, quantity, 'rise' FROM sale_prices WHERE gap > 2
    UNION ALL
    SELECT store, run_date, product_id, variant_id, basic_price, 0, quantity, 'restock'
    FROM sale_prices WHERE basic_price > 0 AND gap BETWEEN -8 AND 2 AND quantity = 0
)
FROM required
UNION
SELECT store, run_date, product_id, variant_id, basic_price, gap, quantity, 'drop'
FROM sale_prices LEFT JOIN (SELECT store, run_date, count(*) AS spent FROM required GROUP BY ALL)
    USING (store, run_date)
WHERE gap < -8
QUALIFY row_number() OVER (PARTITION BY store, run_date
                           ORDER BY basic_price DESC, product_id, variant_id, old_price, quantity)
        <= 50000 - coalesce(spent, 0)
