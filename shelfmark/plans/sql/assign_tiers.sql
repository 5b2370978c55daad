-- The tier of every pending line, in the seven-tier and the six-tier scheme.
SELECT store, product_id, variant_id, basic_price, sort_value, quantity,
       CASE WHEN sort_value = 0 AND quantity = 0 THEN 0 WHEN six_tier = 0 THEN -1 ELSE six_tier END AS tier, six_tier
FROM (SELECT *, CASE WHEN sort_value < 0 THEN 5
                     WHEN sort_value > 0 THEN CASE WHEN basic_price IS NULL THEN 0 WHEN basic_price < 0 THEN NULL
                                                   WHEN basic_price = 0 THEN 1 WHEN basic_price <= 100 THEN 2
                                                   WHEN basic_price <= 200 THEN 3 ELSE 4 END
                END AS six_tier
      FROM pending_updates)
