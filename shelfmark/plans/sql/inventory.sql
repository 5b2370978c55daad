-- The accepted inventory rows.
-- uses: parse_inventory
SELECT * EXCLUDE (reject_reason) FROM parse_inventory WHERE reject_reason IS NULL
