-- The distinct costs, marked up. printf goes by a double's exact binary value.
-- uses: prepare_prices
SELECT p.*,
       if(basic_price = 0, '0',
          printf('%.2f', greatest(rate * basic_price::DOUBLE, basic_price::DOUBLE + margin)))::DECIMAL(12,2)
              AS new_price,
       (new_price - old_price)::DECIMAL(12,2) AS gap
FROM (SELECT DISTINCT * FROM prepare_prices) p JOIN store_profiles USING (store)
