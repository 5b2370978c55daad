-- The actions that turn the published offers into the catalog's.
-- uses: offers, published
SELECT store, feed_id,
       CASE WHEN p.store IS NULL THEN 'insert' WHEN o.store IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.price, o.availability, o.link, p.price.amount AS old_price,
       if(action = 'update', o.price IS DISTINCT FROM old_price, NULL) AS price_differs,
       if(action = 'update', o.availability IS DISTINCT FROM p.availability, NULL) AS stock_differs,
       if(action = 'update', o.link IS DISTINCT FROM p.link, NULL) AS link_differs
FROM offers o FULL JOIN published p USING (store, feed_id)
WHERE action != 'update' OR price_differs OR stock_differs OR link_differs
