-- The feed deletes in requests of 250.
-- uses: repricing_feed_actions
SELECT store, tier, n // 250 AS request_no, count(*)::INT AS entry_count, list(feed_id ORDER BY n) AS feed_ids,
       '{"entries":[' || string_agg(
           json_object('batchId', n % 250, 'merchantId', merchant_id, 'method', 'delete', 'productId', feed_id),
           ',' ORDER BY n) || ']}' AS body
FROM (SELECT *, row_number() OVER (PARTITION BY store, tier ORDER BY work_no) - 1 AS n
      FROM repricing_feed_actions JOIN store_profiles USING (store) WHERE action = 'delete')
GROUP BY store, tier, request_no
