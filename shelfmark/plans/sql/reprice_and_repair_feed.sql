-- Each offer after its last action of every tier, by folding those one by one.
-- uses: repricing_feed_actions, apply_repricing, migrate_catalog, variants, published
WITH steps AS (
    SELECT a.store, feed_id, a.tier, action, a.price, availability, coalesce(c.new_price, v.price) AS built_price,
           CASE WHEN variant_grain THEN if(coalesce(c.new_quantity, inventory_quantity) > 0, 'in stock', 'out of stock')
                WHEN m.migrated IS NOT FALSE THEN 'in stock' END AS built_availability
    FROM (FROM repricing_feed_actions QUALIFY work_no = max(work_no) OVER (PARTITION BY store, feed_id, tier)) a
    JOIN store_profiles s ON s.store = a.store
    JOIN variants v ON v.variant_id = a.variant_id
    LEFT JOIN migrate_catalog m ON m.variant_id = a.variant_id
    LEFT JOIN (FROM apply_repricing WHERE outcome NOT IN ('skipped', 'unknown')) c
        ON c.variant_id = a.variant_id AND c.tier <= a.tier
    QUALIFY row_number() OVER (PARTITION BY a.store, a.work_no ORDER BY c.work_no DESC) = 1
), listed AS (
    SELECT store, feed_id,
           list({'outcome': action, 'tier': tier, 'reinserted': false, 'held': built_availability IS NOT NULL,
                 'sent': {'price': price, 'availability': availability},
                 'offer': {'price': built_price, 'availability': built_availability}} ORDER BY tier) AS steps
    FROM steps GROUP BY ALL
), folded AS (
    SELECT store, feed_id, o.price.amount AS old_price, list_reduce(
        [{'outcome': 'untouched', 'tier': NULL::INT, 'reinserted': false, 'held': o.feed_id IS NOT NULL, 'sent': NULL,
          'offer': {'price': o.price.amount, 'availability': o.availability}}] || coalesce(steps, []),
        lambda state, step: {
            'outcome': CASE WHEN step.outcome = 'delete' THEN 'deleted' WHEN state.held THEN 'updated'
                            WHEN step.held THEN 'inserted' ELSE 'not_rebuilt' END,
            'tier': step.tier,
            'reinserted': state.reinserted OR (step.outcome = 'update' AND NOT state.held AND step.held),
            'held': step.outcome = 'update' AND (state.held OR step.held),
            'sent': step.sent,
            'offer': if(state.held, step.sent, step.offer)}) AS state
    FROM published o FULL JOIN listed USING (store, feed_id)
)
SELECT store, feed_id, state.outcome AS outcome, state.tier AS last_tier, state.reinserted AS reinserted, old_price,
       if(state.held, state.offer.price, NULL) AS price, if(state.held, state.offer.availability, NULL) AS availability
FROM folded
