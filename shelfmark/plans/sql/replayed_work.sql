-- What each row of a table named "work" does to its variant, by folding the variant's rows one by one.
-- uses: variants
WITH asked AS (
    SELECT w.*, v.price, v.inventory_quantity, v.variant_id IS NOT NULL AND rate IS NOT NULL AS known,
           if(basic_price = 0, NULL,
              printf('%.2f', greatest(rate * basic_price::DOUBLE, basic_price::DOUBLE + margin)))::DECIMAL(12,2)
                  AS asked
    FROM work w LEFT JOIN store_profiles USING (store) LEFT JOIN variants v USING (store, product_id, variant_id)
), folded AS (
    SELECT *, list_reduce(
               [{'price': price, 'stock': inventory_quantity}] || coalesce(earlier, []),
               lambda state, step: CASE WHEN step.price IS NULL THEN {'price': state.price, 'stock': 0}
                                        WHEN step.price = state.price THEN state
                                        ELSE {'price': step.price, 'stock': coalesce(nullif(state.stock, 0), 3)} END
           ) AS found
    FROM (SELECT *, list({'price': asked, 'stock': 0}) FILTER (basic_price IS NOT NULL)
                        OVER (PARTITION BY store, product_id, variant_id ORDER BY work_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
          FROM asked)
)
SELECT store, work_no, tier, product_rank, product_id, variant_id, basic_price,
       CASE WHEN basic_price IS NULL THEN 'skipped' WHEN NOT known THEN 'unknown' WHEN basic_price = 0 THEN 'sold_out'
            WHEN asked = found.price THEN 'unchanged' ELSE 'repriced' END AS outcome,
       if(outcome IN ('skipped', 'unknown'), NULL, found.price) AS old_price,
       if(outcome = 'repriced', asked, old_price) AS new_price,
       CASE outcome WHEN 'sold_out' THEN 0 WHEN 'unchanged' THEN found.stock
                    WHEN 'repriced' THEN coalesce(nullif(found.stock, 0), 3) END AS new_quantity,
       if(outcome = 'repriced',
          round(asked * 1.2 + 1 + 0.01 * (('0x' || md5('list price:' || variant_id)[:8])::BIGINT % 401), 2),
          NULL)::DECIMAL(12,2) AS compare_at_price
FROM folded
