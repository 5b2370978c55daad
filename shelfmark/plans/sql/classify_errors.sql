-- Every logged failure with its class and the wait before a retry.
SELECT source_table, source_id, store,
       CASE WHEN contains(note, 'Exceeded 2 calls per second for api client') THEN 'rate_limit'
            WHEN contains(note, 'Daily variant creation limit reached') THEN 'daily_limit'
                ELSE 'other' END AS error_class,
       if(error_class = 'rate_limit',
          coalesce(1 + try_cast(regexp_extract(note, 'Retry-After'': ''([0-9]\.[0-9])', 1) AS DOUBLE), 3),
          NULL) AS retry_seconds
FROM (FROM (SELECT 'page_log' AS source_table, seq AS source_id, store, note FROM page_log
            UNION ALL SELECT 'price_log', seq, store, note FROM price_log)
      WHERE coalesce(note, '') NOT IN ('Done', 'Processing')
      UNION SELECT 'feed_calls', call_id, store, error_text FROM feed_calls WHERE error_text IS NOT NULL)
