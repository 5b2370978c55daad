-- What the feed is told after the pending updates.
-- uses: apply_repricing, choose_offer_variant
WITH applied AS (
    SELECT a.*, variant_grain, count(*) OVER (PARTITION BY store, tier, product_id) AS n
    FROM apply_repricing a JOIN store_profiles USING (store)
    WHERE outcome NOT IN ('skipped', 'unknown')
), standing AS (
    SELECT a.store, a.work_no, a.tier, a.product_id, v.variant_id, v.variant_no,
           if(b.work_no IS NULL, v.price, b.new_price) AS price,
           if(b.work_no IS NULL, v.inventory_quantity, b.new_quantity) AS stock
    FROM applied a
    JOIN choose_offer_variant c ON c.product_id = a.product_id AND coalesce(c.reject_reason, 'no_price') = 'no_price'
    JOIN variants v ON v.product_id = a.product_id
    LEFT JOIN applied b ON b.variant_id = v.variant_id AND b.work_no <= a.work_no
    WHERE a.n = 1
    QUALIFY row_number() OVER (PARTITION BY a.store, a.work_no, v.variant_id ORDER BY b.work_no DESC) = 1
), offered AS (
    SELECT store, work_no, tier, product_id, variant_id, new_price AS price, outcome != 'sold_out' AS in_stock
    FROM applied WHERE variant_grain
    UNION ALL
    SELECT store, max(work_no) OVER pair, tier, product_id, variant_id, new_price, outcome != 'sold_out'
    FROM applied WHERE NOT variant_grain AND n = 2
    WINDOW pair AS (PARTITION BY store, tier, product_id)
    QUALIFY row_number() OVER (pair ORDER BY if(outcome = 'sold_out', work_no, NULL) DESC NULLS FIRST, new_price,
        work_no) = 1
    UNION ALL
    SELECT store, work_no, tier, product_id, variant_id, price, coalesce(stock, 0) != 0
    FROM standing
    WINDOW pair AS (PARTITION BY store, work_no)
    QUALIFY count(price) OVER pair = 2 AND price != 0
        AND row_number() OVER (pair ORDER BY price = 0, price, variant_no) = 1
)
SELECT store, work_no, tier, product_id, variant_id,
       'online:en:US:' || if(variant_grain, offer_prefix || product_id || '_' || variant_id, product_id::VARCHAR)
           AS feed_id,
       if(tier IN (0, 1), 'delete', 'update') AS action, price, if(in_stock, 'in stock', 'out of stock') AS availability
FROM offered JOIN store_profiles USING (store)
