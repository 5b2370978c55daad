-- The range of the stores' best prices for books that several of them sell.
-- uses: normalize_isbns
SELECT isbn13, item_condition, count(*) AS store_count, min(price) AS low_price, max(price) AS high_price,
       (high_price - low_price)::DECIMAL(12,2) AS spread, first(store ORDER BY price, store) AS cheapest_store
FROM (SELECT isbn13, if(regexp_matches(title, '[uU][sS][eE][dD]'), 'used', 'new') AS item_condition, store,
             min(price) AS price
      FROM variants JOIN normalize_isbns USING (store, variant_id)
      WHERE price > 0 AND inventory_quantity > 0 AND converted GROUP BY ALL)
GROUP BY isbn13, item_condition HAVING count(*) > 1
