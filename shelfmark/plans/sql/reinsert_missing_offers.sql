-- The offers that the feed said it lacks, rebuilt where the catalog still gives them.
-- uses: match_batch_responses, offers
SELECT m.*, offer_id IS NOT NULL AS rebuilt, product_id, variant_id, price, availability, item_condition, link
FROM (SELECT store, feed_id, count(*) AS refusals, max(called_at) AS last_refused_at
      FROM match_batch_responses WHERE outcome = 'missing' GROUP BY ALL) m
LEFT JOIN offers USING (store, feed_id)
