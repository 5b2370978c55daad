-- How much of the sold-out inventory was crawled.
SELECT site, run_date, count(*) AS row_count, count(DISTINCT variantid) AS variant_count, max(price) AS top_price,
       count(*) FILTER (crawled) AS crawled_rows
FROM (SELECT *, EXISTS (FROM crawl_quotes q
                        WHERE q.run_date = i.run_date AND asin = string_split(asin_condition, '_')[1]) AS crawled
      FROM inventory_rows i WHERE quantity = 0)
GROUP BY ALL
