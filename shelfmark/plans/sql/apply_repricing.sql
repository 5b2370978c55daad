-- The outcome of every pending update.
-- uses: order_updates AS work, replayed_work
SELECT * EXCLUDE (product_rank) FROM replayed_work
