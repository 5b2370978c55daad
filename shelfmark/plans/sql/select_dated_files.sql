-- The landed files, and whether each belongs to its day's run.
SELECT kind, code, run_date, file_name, count(*) AS row_count,
       try_strptime(regexp_extract(split_part(file_name, '_', 3), '^[0-9]{8}$'), '%Y%m%d')::DATE AS name_date,
       regexp_full_match(file_name, regexp_escape(lower(code)) || '_' || kind || '_' || strftime(run_date, '%Y%m%d')
                                    || if(kind = 'price', '.+newused\.csv', '.+\.txt'), 's') AS selected
FROM (SELECT 'price' AS kind, store AS code, run_date, file_name FROM crawl_quotes
      UNION ALL
      SELECT 'reference', site, run_date, file_name FROM inventory_rows)
GROUP BY kind, code, run_date, file_name
