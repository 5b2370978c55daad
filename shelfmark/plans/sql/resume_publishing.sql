-- The offers on the pages that each store's latest run left.
-- uses: publish_catalog, page_resume_points
SELECT store, feed_id, page, request_no, batch_id, price, availability, link
FROM publish_catalog
LEFT JOIN (SELECT store, next_page, if(end_page < page_count, end_page, NULL) AS stop
           FROM page_log JOIN page_resume_points USING (store, run_id)
           QUALIFY row_number() OVER (PARTITION BY store ORDER BY run_id DESC, seq DESC) = 1) USING (store)
WHERE page >= coalesce(next_page, 1) AND (stop IS NULL OR page <= stop)
