-- Repeated keys and missing values in the raw inventory.
SELECT site, run_date, rule, column_name, bad_value, count(*) AS row_count
FROM (SELECT site, run_date, 'primary_key' AS rule, 'variantid' AS column_name, variantid::VARCHAR AS bad_value
      FROM inventory_rows
      UNION ALL SELECT site, run_date, 'unique', 'asin_condition', asin_condition FROM inventory_rows
      UNION ALL SELECT site, run_date, 'not_null', 'productid', '' FROM inventory_rows WHERE productid IS NULL
      UNION ALL SELECT site, run_date, 'not_null', 'variantid', '' FROM inventory_rows WHERE variantid IS NULL
      UNION ALL SELECT site, run_date, 'not_null', 'price', '' FROM inventory_rows WHERE price IS NULL)
WHERE bad_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1 OR rule = 'not_null'
