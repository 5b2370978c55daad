-- Handles without their leading ISBNs.
SELECT store, id AS product_id, handle,
       coalesce(array_to_string(tokens[CASE WHEN len(tokens) < 2 OR kinds[1] IS NULL THEN 1
                                            WHEN kinds[2] != kinds[1] THEN 3 ELSE 2 END:], '-'), '') AS new_handle,
       new_handle != handle AS changed, count(*) OVER (PARTITION BY store, new_handle) AS shared_by
FROM (SELECT *, string_split(handle, '-') AS tokens,
             [CASE WHEN regexp_full_match(t, '[0-9]{13}') THEN 'long'
                   WHEN regexp_full_match(t, '[0-9]{9}.', 's') THEN 'short' END FOR t IN tokens] AS kinds
      FROM catalog_products)
