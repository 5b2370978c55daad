-- The inventory without a quote, and the likely cause.
-- uses: quotes, inventory
SELECT DISTINCT i.*,
       CASE WHEN NOT regexp_full_match(isbn10, '[0-9]{9}[0-9X]')
              OR isbn10[10] != '0123456789X'[1 + list_sum([n * try_cast(isbn10[n] AS INT) FOR n IN range(1,
                  10)])::INT % 11]
                THEN 'bad_isbn'
            WHEN item_condition NOT IN ('new', 'used') THEN 'bad_condition'
            WHEN NOT EXISTS (FROM quotes q WHERE q.store = i.store AND q.run_date = i.run_date) THEN 'no_crawl'
            WHEN EXISTS (FROM quotes q WHERE q.store = i.store AND q.run_date = i.run_date AND q.isbn10 = i.isbn10)
                THEN 'other_condition'
            ELSE 'not_crawled' END AS cause
FROM inventory i ANTI JOIN quotes USING (store, run_date, isbn10, item_condition)
