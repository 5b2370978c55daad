-- Where each publishing run would go on.
SELECT store, run_id, page AS last_page, coalesce(failed AND failed_before AND page = page_before, false) AS gave_up,
       page + (NOT failed OR gave_up)::INT AS next_page, next_page > end_page AS finished
FROM (SELECT *, note IS DISTINCT FROM 'Done' AS failed, lag(failed) OVER run AS failed_before,
             lag(page) OVER run AS page_before
      FROM page_log WINDOW run AS (PARTITION BY store, run_id ORDER BY seq)
      QUALIFY lead(seq) OVER run IS NULL)
