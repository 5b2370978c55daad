-- The ordered work from each store's resume point on.
-- uses: order_updates, plan_resume_points
SELECT o.*
FROM order_updates o
LEFT JOIN (FROM plan_resume_points QUALIFY run_id = max(run_id) OVER (PARTITION BY store)) USING (store)
WHERE (tier, product_rank) >= (coalesce(next_tier, 0), coalesce(next_index, 0))
