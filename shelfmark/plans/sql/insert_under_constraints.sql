-- What a table with a primary key, a unique key and a required price says to each inventory row in turn.
-- uses: inventory
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY run_date, variant_id, product_id, isbn10, item_condition, old_price, quantity)
                  AS turn
    FROM inventory
), contest AS (
    -- A row goes in once no earlier one that shares a key is left, and then puts out all that share one with it.
    SELECT turn, store, variant_id, isbn10, item_condition, false AS goes_in FROM offered WHERE old_price IS NOT NULL
    UNION ALL
    SELECT * REPLACE (turn = min(turn) OVER (PARTITION BY store, variant_id)
                      AND turn = min(turn) OVER (PARTITION BY store, isbn10, item_condition) AS goes_in)
    FROM (FROM contest QUALIFY NOT bool_or(goes_in) OVER (PARTITION BY store, variant_id)
                           AND NOT bool_or(goes_in) OVER (PARTITION BY store, isbn10, item_condition))
), kept AS (
    FROM offered SEMI JOIN (FROM contest WHERE goes_in) USING (turn)
), judged AS (
    SELECT o.*, CASE WHEN o.old_price IS NULL THEN 'not_null' WHEN p.turn < o.turn THEN 'primary_key'
                     WHEN u.turn < o.turn THEN 'unique' ELSE 'inserted' END AS outcome,
           CASE outcome WHEN 'primary_key' THEN p.turn WHEN 'unique' THEN u.turn END AS held_turn
    FROM offered o
    LEFT JOIN kept p ON p.store = o.store AND p.variant_id = o.variant_id
    LEFT JOIN kept u ON u.store = o.store AND u.isbn10 = o.isbn10 AND u.item_condition = o.item_condition
)
SELECT j.store, j.run_date, j.product_id, j.variant_id, j.isbn10, j.item_condition, j.old_price, j.quantity, outcome,
       h.variant_id AS held_variant_id, h.old_price AS held_price, h.run_date AS held_since
FROM judged j LEFT JOIN kept h ON h.turn = j.held_turn
