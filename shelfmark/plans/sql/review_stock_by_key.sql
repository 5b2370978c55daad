-- Each store's latest inventory with the latest cost of each book and the storefront's state of each variant.
-- uses: inventory, latest_days, upsert_latest_quotes, variants
SELECT i.*, q.basic_price, q.run_date AS quoted_on, v.price AS shown_price, v.inventory_quantity AS shown_stock
FROM (FROM inventory SEMI JOIN latest_days USING (store, run_date)) i
LEFT JOIN upsert_latest_quotes q USING (store, isbn10, item_condition)
LEFT JOIN variants v USING (store, product_id, variant_id)
