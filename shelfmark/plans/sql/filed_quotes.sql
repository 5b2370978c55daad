-- Every crawl line as a typed quote or a reject reason, with the name of its file.
SELECT store, run_date, crawl_time,
       if(reject_reason IS NULL, asin, NULL) AS isbn10,
       if(reject_reason IS NULL, if(string_split(sku, '-')[-1][2] = '0', 'used', 'new'), NULL) AS item_condition,
       if(reject_reason IS NULL, coalesce(try_cast(cost AS DECIMAL(12,2)), 0), NULL) AS basic_price,
       reject_reason, file_name
FROM (
    SELECT *, trim(coalesce(price, ''), ' ') AS cost,
           CASE WHEN NOT regexp_full_match(file_name, regexp_escape(lower(store)) || '_price_'
                         || strftime(run_date, '%Y%m%d') || '.+newused\.csv', 's') THEN 'file'
                WHEN coalesce(asin, '') = '' THEN 'asin'
                WHEN sku IS NULL OR length(string_split(sku, '-')[-1]) < 2 THEN 'sku'
                WHEN NOT regexp_full_match(cost, '|None|-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN 'price'
           END AS reject_reason
    FROM crawl_quotes
)
