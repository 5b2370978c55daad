-- Each variant as it was first seen.
-- uses: inventory
SELECT store, variant_id, product_id, isbn10, item_condition, old_price, run_date AS created_date
FROM inventory
QUALIFY row_number() OVER (PARTITION BY store, variant_id
                           ORDER BY run_date, product_id, isbn10, item_condition, old_price) = 1
