-- The updates that each threshold and drop limit would cause.
-- uses: sale_prices
SELECT store, run_date, gap_threshold, drop_limit,
       count(*) FILTER (gap > gap_threshold) AS rises,
       coalesce(sum(gap) FILTER (gap > gap_threshold), 0) AS rise_total,
       count(*) FILTER (gap < drop_limit) AS drops,
       count(*) FILTER (gap BETWEEN drop_limit AND gap_threshold AND basic_price > 0 AND quantity = 0) AS restocks
FROM (SELECT *, unnest([-5, -8, -12]) AS drop_limit
      FROM (SELECT *, unnest([0, 1, 2, 3, 5, 10]) AS gap_threshold FROM sale_prices))
GROUP BY ALL
