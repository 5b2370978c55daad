-- The feed entries for the differences between all offers before and after the edit requests.
-- uses: offers, possible_offers, migrated_picks, update_variants, placeholder_images, delete_products
WITH edited AS (
    SELECT store, 'online:en:US:' || offer_id AS feed_id, product_id, variant_id, u.price,
           if(NOT variant_grain OR u.quantity > 0, 'in stock', 'out of stock') AS availability,
           [src FOR src IN i.images IF src != ''] AS images
    FROM (FROM possible_offers SEMI JOIN delete_products USING (product_id) WHERE NOT after_migration)
    JOIN update_variants u USING (store, product_id, variant_id)
    JOIN placeholder_images i USING (store, product_id)
    LEFT JOIN (SELECT product_id, reject_reason FROM migrated_picks) USING (product_id)
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY variant_grain OR (coalesce(reject_reason, 'no_price') = 'no_price' AND u.price != 0
        AND count(u.price) OVER product = 2
        AND row_number() OVER (product ORDER BY u.price = 0, u.price, variant_no) = 1)
), compared AS (
    SELECT store, feed_id,
           CASE WHEN e.variant_id IS NULL THEN 'delete'
                WHEN o.variant_id IS DISTINCT FROM e.variant_id OR o.images[:10] != e.images[:10] THEN 'insert'
                WHEN o.price IS DISTINCT FROM e.price OR o.availability != e.availability
                    THEN if(e.price IS NULL, 'insert', 'update') END AS action,
           coalesce(e.product_id, o.product_id) AS product_id, coalesce(e.variant_id, o.variant_id) AS variant_id,
           o.price AS old_price, e.price, e.availability
    FROM offers o FULL JOIN edited e USING (store, feed_id)
)
SELECT * EXCLUDE (place), (place // 250)::INT AS request_no, (place % 250)::INT AS batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY store, action ORDER BY product_id, variant_id) - 1 AS place
      FROM compared WHERE action IS NOT NULL)
