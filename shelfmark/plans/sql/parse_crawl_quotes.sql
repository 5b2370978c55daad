-- Every crawl line as a typed quote or a reject reason.
-- uses: filed_quotes
SELECT * EXCLUDE (file_name) FROM filed_quotes
