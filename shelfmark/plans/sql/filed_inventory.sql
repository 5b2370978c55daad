-- Every inventory line as a stocked variant or a reject reason, with the name of its file.
SELECT store, run_date, productid AS product_id, variantid AS variant_id, price AS old_price, quantity,
       if(reject_reason IS NULL, parts[1], NULL) AS isbn10,
       if(reject_reason IS NULL, parts[2], NULL) AS item_condition,
       reject_reason, file_name
FROM (
    SELECT *, string_split(asin_condition, '_') AS parts,
           CASE WHEN NOT regexp_full_match(file_name, regexp_escape(lower(site)) || '_reference_'
                         || strftime(run_date, '%Y%m%d') || '.+\.txt', 's') THEN 'file'
                WHEN store IS NULL THEN 'site'
                WHEN productid IS NULL OR variantid IS NULL THEN 'id'
                WHEN coalesce(parts[1], '') = '' OR coalesce(parts[2], '') = '' THEN 'isbn'
           END AS reject_reason
    FROM (SELECT *, (SELECT min(store) FROM store_profiles WHERE list_contains(sites, site)) AS store
          FROM inventory_rows)
)
