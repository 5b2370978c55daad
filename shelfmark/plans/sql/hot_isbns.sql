-- The books with at least 1% of a store's crawl lines.
SELECT store, asin, sum(count(*)) OVER (PARTITION BY store)::BIGINT AS store_lines, count(*) AS est_lines
FROM crawl_quotes WHERE asin != ''
GROUP BY store, asin
QUALIFY 100 * est_lines >= store_lines
