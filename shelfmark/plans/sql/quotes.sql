-- The accepted quotes.
-- uses: parse_crawl_quotes
SELECT * EXCLUDE (reject_reason) FROM parse_crawl_quotes WHERE reject_reason IS NULL
