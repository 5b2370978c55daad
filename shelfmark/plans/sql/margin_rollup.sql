-- Stock value and cost per day, store and product type, with subtotals.
-- uses: sale_prices
SELECT run_date, (2 - grouping(store) - grouping(kind))::INT AS depth, coalesce(store, '(all)') AS store,
       coalesce(kind, '(all)') AS product_type, count(*) AS variant_count,
       count(*) FILTER (old_price < basic_price) AS below_cost, count(*) FILTER (gap > 0) AS below_markup,
       sum(quantity * old_price) AS stock_value, sum(quantity * basic_price) AS stock_cost
FROM (SELECT s.*, coalesce(nullif(product_type, ''), '(none)') AS kind
      FROM sale_prices s LEFT JOIN catalog_products p ON p.store = s.store AND p.id = s.product_id
      WHERE basic_price > 0 AND quantity > 0 AND old_price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY s.store, run_date, variant_id
                                 ORDER BY basic_price, product_id, old_price, quantity) = 1) stock
GROUP BY run_date, ROLLUP (stock.store, kind)
