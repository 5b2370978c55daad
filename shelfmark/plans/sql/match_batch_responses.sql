-- The outcome of every request entry.
-- uses: request_entries
WITH answers AS (
    SELECT call_id, (answer ->> 'batchId')::BIGINT AS batch_id, arg_min(answer, n) AS answer
    FROM (SELECT call_id, unnest(answers) AS answer, generate_subscripts(answers, 1) AS n
          FROM (SELECT call_id, json_extract(response, '$.entries[*]') AS answers FROM calls))
    GROUP BY 1, 2
)
SELECT call_id, e.batch_id, store, endpoint, called_at, feed_id,
       CASE WHEN kind IS DISTINCT
           FROM ('content#' || if(endpoint = 'inventory', 'inventory', 'products') || 'CustomBatchResponse')
                THEN 'failed_batch'
            WHEN answer IS NULL THEN 'unanswered'
            WHEN (answer ->> 'errors') IS NULL THEN 'ok'
            WHEN endpoint = 'inventory'
                AND (answer ->> '$.errors.message') = 'cannot update inventory of non-existing product'
                THEN 'missing'
            ELSE 'error' END AS outcome,
       if(outcome IN ('missing', 'error'), answer ->> '$.errors.message', NULL) AS message
FROM request_entries e LEFT JOIN answers USING (call_id, batch_id)
