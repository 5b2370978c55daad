-- Every inventory line as a stocked variant or a reject reason.
-- uses: filed_inventory
SELECT * EXCLUDE (file_name) FROM filed_inventory
