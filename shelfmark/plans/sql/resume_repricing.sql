-- The outcome of the work that a stopped run left.
-- uses: remaining_work AS work, replayed_work
SELECT * EXCLUDE (basic_price, old_price, compare_at_price) FROM replayed_work
