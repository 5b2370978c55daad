-- The elements of every listing page, numbered from 1.
-- uses: calls
SELECT store, call_id, endpoint, called_at, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
FROM (SELECT *, json_extract(response, '$.resources[*]') AS items FROM calls)
