-- The stock of the earlier days after the deletions, the newest day's changes and then its new variants.
-- uses: inventory, insert_under_constraints AS offered
WITH withdrawn AS (
    SELECT store, product_id FROM edit_requests WHERE edit_kind = 'delete_product'
), kept AS (
    SELECT store, run_date, product_id, variant_id, isbn10, item_condition, old_price, quantity
    FROM offered ANTI JOIN withdrawn USING (store, product_id)
    WHERE outcome = 'inserted' AND run_date < (SELECT max(run_date) FROM inventory)
), lines AS (
    SELECT store, run_date, product_id, variant_id, isbn10, item_condition, old_price, quantity
    FROM inventory ANTI JOIN withdrawn USING (store, product_id)
    WHERE run_date = (SELECT max(run_date) FROM inventory)
    QUALIFY row_number() OVER (
        PARTITION BY store, variant_id ORDER BY old_price DESC NULLS LAST, quantity DESC NULLS LAST,
            product_id DESC NULLS LAST, isbn10 DESC NULLS LAST, item_condition DESC NULLS LAST) = 1
), proposed AS (
    SELECT store, k.run_date, coalesce(l.product_id, k.product_id) AS product_id, variant_id,
           coalesce(l.isbn10, k.isbn10) AS isbn10, coalesce(l.item_condition, k.item_condition) AS item_condition,
           coalesce(l.old_price, k.old_price) AS old_price, coalesce(l.quantity, k.quantity) AS quantity
    FROM kept k JOIN lines l USING (store, variant_id)
    EXCEPT FROM kept
), judged AS (
    SELECT p.*, CASE WHEN p.isbn10 || p.item_condition IS NOT NULL THEN nullif(coalesce(k.variant_id,
               min(p.variant_id) OVER (PARTITION BY p.store, p.isbn10, p.item_condition)), p.variant_id) END AS holder
    FROM proposed p LEFT JOIN kept k USING (store, isbn10, item_condition)
), revised AS (
    SELECT * EXCLUDE holder, 'updated' AS outcome, holder AS held_variant_id FROM judged WHERE holder IS NULL
    UNION ALL
    SELECT k.*, 'unique', holder FROM kept k JOIN judged USING (store, variant_id) WHERE holder IS NOT NULL
    UNION ALL
    SELECT k.*, if(l.run_date IS NULL, 'unlisted', 'unchanged'), NULL
    FROM (FROM kept ANTI JOIN proposed USING (store, variant_id)) k LEFT JOIN lines l USING (store, variant_id)
)
FROM revised
UNION ALL
SELECT *, 'inserted', NULL
FROM lines ANTI JOIN revised a USING (store, variant_id) ANTI JOIN revised b USING (store, isbn10, item_condition)
WHERE variant_id IS NOT NULL AND old_price IS NOT NULL
QUALIFY isbn10 || item_condition IS NULL
     OR row_number() OVER (PARTITION BY store, isbn10, item_condition ORDER BY variant_id) = 1
