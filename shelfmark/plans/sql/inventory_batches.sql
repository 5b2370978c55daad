-- The feed updates in requests of 250.
-- uses: repricing_feed_actions
SELECT store, tier, n // 250 AS request_no, count(*)::INT AS entry_count, list(feed_id ORDER BY n) AS feed_ids,
       (count(*) FILTER (availability = 'in stock'))::INT AS in_stock, coalesce(sum(price), 0) AS price_total,
       '{"entries":[' || string_agg(
           printf('{"batchId":%d,"merchantId":%d,"storeCode":"online","productId":%s,'
                  || '"inventory":{"availability":"%s","price":{%s"currency":"USD"}}}',
                  n % 250, merchant_id, to_json(feed_id)::VARCHAR, availability,
                  coalesce('"value":' || price || ',', '')),
           ',' ORDER BY n) || ']}' AS body
FROM (SELECT *, row_number() OVER (PARTITION BY store, tier ORDER BY work_no) - 1 AS n
      FROM repricing_feed_actions JOIN store_profiles USING (store) WHERE action = 'update')
GROUP BY store, tier, request_no
