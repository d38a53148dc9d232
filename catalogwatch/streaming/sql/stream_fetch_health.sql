-- Failure and throttling per site in sliding ten-minute windows.
-- uses: operators/fetches
SELECT site, window_start, count(*) AS n_fetches, count(*) FILTER (delivered) AS n_ok,
       count(*) FILTER (status IN (403, 429)) AS n_throttled, max(elapsed_ms) AS max_elapsed_ms,
       n_fetches - n_ok >= 3 AND n_fetches - n_ok > n_fetches / 2 AS unhealthy
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM fetches
) JOIN listings USING (prefix)
GROUP BY site, window_start
