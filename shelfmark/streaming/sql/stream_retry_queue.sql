-- The offers with failed entries after their last success.
-- uses: match_batch_responses
SELECT store, feed_id, arg_min(endpoint, age) AS endpoint, arg_min(outcome, age) AS outcome,
       arg_min(call_id, age) AS last_call_id, count(*) AS failures, min(called_at) AS failing_since
FROM (SELECT *, row_number() OVER backwards AS age FROM match_batch_responses
      WINDOW backwards AS (PARTITION BY store, feed_id ORDER BY called_at DESC, call_id DESC, batch_id DESC)
      QUALIFY NOT bool_or(outcome = 'ok') OVER backwards)
GROUP BY store, feed_id
