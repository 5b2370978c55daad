-- The entries of every batch request.
-- uses: calls
SELECT * EXCLUDE (entry), (entry ->> 'batchId')::INT AS batch_id,
       if(endpoint = 'insert', 'online:en:US:' || (entry ->> '$.product.offerId'), entry ->> 'productId') AS feed_id,
       if(endpoint = 'insert', json_extract(entry, 'product'), json_extract(entry, 'inventory')) AS sent
FROM (SELECT call_id, store, endpoint, called_at, response ->> 'kind' AS kind,
             unnest(json_extract(request, '$.entries[*]')) AS entry
      FROM calls WHERE endpoint IN ('insert', 'inventory', 'delete'))
