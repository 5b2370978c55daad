-- The insert requests of a full publication.
-- uses: publish_catalog
SELECT p.store, page, request_no, count(*)::INT AS entry_count, arg_min(feed_id, batch_id) AS first_feed_id,
       arg_max(feed_id, batch_id) AS last_feed_id, coalesce(sum(price), 0) AS price_total,
       '{"entries":[' || string_agg(
           printf('{"batchId":%d,"merchantId":%d,"method":"insert","product":%s}', batch_id, merchant_id, document),
           ',' ORDER BY batch_id) || ']}' AS body
FROM publish_catalog p JOIN offer_documents d ON d.store = p.store AND feed_id = 'online:en:US:' || offer_id
GROUP BY p.store, page, request_no
