-- Where each repricing run would go on.
WITH runs AS (
    SELECT store, run_id, list((tier, last_id) ORDER BY seq DESC) AS places,
           CASE WHEN last(note ORDER BY seq) = 'Done' THEN max(seq)
                ELSE coalesce(max(seq) FILTER (note = 'Processing'), max(seq) FILTER (note = 'Done')) END AS anchor_seq,
           count(*) > 1 AND places[1] = places[2] AS skipped
    FROM price_log GROUP BY store, run_id
)
SELECT r.store, r.run_id, anchor_seq, coalesce(tier, 0) AS next_tier,
       coalesce(done_count, 0) + skipped::INT AS next_index, skipped
FROM runs r LEFT JOIN price_log ON seq = anchor_seq
