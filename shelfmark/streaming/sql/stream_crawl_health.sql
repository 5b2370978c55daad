-- The crawl per store and UTC hour.
-- uses: parse_crawl_quotes
SELECT store, to_timestamp(3600 * floor(epoch(crawl_time) / 3600)) AS hour_start, count(*) AS line_count,
       count(reject_reason) AS rejected, count(*) FILTER (basic_price = 0) AS unavailable,
       count(*) FILTER (epoch(crawl_time) < epoch(run_date)) AS stale,
       min(basic_price) FILTER (basic_price > 0) AS low_cost, max(basic_price) FILTER (basic_price > 0) AS high_cost
FROM parse_crawl_quotes WHERE crawl_time IS NOT NULL
GROUP BY store, hour_start
