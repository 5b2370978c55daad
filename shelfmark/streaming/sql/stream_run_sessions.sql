-- Each run's stretches without a pause of over 300 seconds.
SELECT store, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (note IS DISTINCT FROM 'Done') AS failures, min(page) AS low_page, max(page) AS high_page
FROM (SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY store, run_id ORDER BY logged_at) AS stretch
      FROM (SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY store,
                   run_id ORDER BY logged_at)) AS pause
            FROM page_log))
GROUP BY store, run_id, stretch
