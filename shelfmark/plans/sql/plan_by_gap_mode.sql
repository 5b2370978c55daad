-- What each gap comparison selects among costs of at most 100.
-- uses: sale_prices
SELECT gap_mode, store, run_date, product_id, variant_id, basic_price, if(reason = 'restock', 0, gap) AS sort_value,
       quantity, reason
FROM (SELECT *, '<' AS gap_mode, 'match' AS reason FROM sale_prices WHERE gap < 2
      UNION ALL SELECT *, '==', 'match' FROM sale_prices WHERE gap = 2
      UNION ALL SELECT *, '>', 'match' FROM sale_prices WHERE gap > 2
      UNION ALL SELECT *, '>', 'drop' FROM sale_prices WHERE gap < -8
      UNION ALL SELECT *, '>', 'restock' FROM sale_prices WHERE gap BETWEEN -8 AND 2 AND basic_price > 0
          AND quantity = 0)
WHERE basic_price <= 100
