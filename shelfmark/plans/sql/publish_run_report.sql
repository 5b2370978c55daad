-- Pages, failures and speed of every publishing run.
SELECT store, run_id, count(*) AS attempts, count(*) FILTER (NOT done) AS failures,
       count(DISTINCT page) FILTER (done) AS pages_done,
       coalesce(list(DISTINCT page ORDER BY page) FILTER (NOT ever_done), []) AS lost_pages,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS elapsed_seconds,
       elapsed_seconds / nullif(count(*) FILTER (done AND seq > first_seq), 0) AS seconds_per_page
FROM (SELECT *, note IS NOT DISTINCT FROM 'Done' AS done,
             bool_or(done) OVER (PARTITION BY store, run_id, page) AS ever_done,
             min(seq) OVER (PARTITION BY store, run_id) AS first_seq
      FROM page_log)
GROUP BY store, run_id
