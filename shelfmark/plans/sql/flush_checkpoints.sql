-- The flushes of each tier, found one after another.
-- uses: repricing_feed_actions, order_updates
WITH RECURSIVE products AS (
    SELECT store, tier, product_id, product_rank,
           sum(count(*)) OVER (PARTITION BY store, tier ORDER BY product_rank)::BIGINT AS through,
           sum(count(*)) OVER (PARTITION BY store, tier) = through AS closing
    FROM repricing_feed_actions JOIN order_updates USING (store, work_no, tier, product_id)
    GROUP BY store, tier, product_id, product_rank
), flushes AS (
    SELECT DISTINCT store, tier, -1::BIGINT AS flush_no, 0::BIGINT AS through, 0::BIGINT AS action_count FROM products
    UNION ALL
    SELECT f.store, f.tier, flush_no + 1, min(p.through), min(p.through) - f.through
    FROM flushes f JOIN products p USING (store, tier)
    WHERE p.through >= f.through + 50 OR (closing AND p.through > f.through)
    GROUP BY f.store, f.tier, flush_no, f.through
)
SELECT store, tier, flush_no, action_count, product_id AS last_product_id,
       if(closing, tier_size, product_rank + 1) AS done_count, tier_size, if(closing, 'Done', 'Processing') AS note
FROM flushes
JOIN products USING (store, tier, through)
JOIN (SELECT store, tier, count(DISTINCT product_id) AS tier_size FROM order_updates GROUP BY ALL) USING (store, tier)
