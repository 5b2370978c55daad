-- The feed after its accepted entries, by folding each offer's entries one by one.
-- uses: published, match_batch_responses
SELECT store, feed_id, state.price, state.availability, state.call_id AS last_call_id
FROM (SELECT store, feed_id, list_reduce(
                 [{'endpoint': if(p.store IS NULL, 'delete', 'insert'), 'price': price.amount,
                   'availability': availability, 'call_id': NULL::BIGINT}] || coalesce(steps, []),
                 lambda state, step: if(step.endpoint = 'inventory' AND state.endpoint = 'delete', state, step))
                     AS state
      FROM published p
      FULL JOIN (SELECT e.store, e.feed_id,
                        list({'endpoint': e.endpoint, 'price': (sent ->> '$.price.value')::DECIMAL(12,2),
                              'availability': sent ->> 'availability', 'call_id': call_id}
                             ORDER BY e.called_at, call_id, batch_id) AS steps
                 FROM request_entries e JOIN match_batch_responses USING (call_id, batch_id)
                 WHERE outcome = 'ok' GROUP BY ALL) USING (store, feed_id))
WHERE state.endpoint != 'delete'
