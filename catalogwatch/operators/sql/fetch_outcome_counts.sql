-- Fetches and their latency per site, day and outcome.
-- uses: operators/fetches
SELECT site, fetched_at::DATE AS fetch_day,
       CASE WHEN delivered THEN 'ok'
            WHEN status IN (403, 429) THEN 'throttled'
            WHEN status IN (520, 522, 523, 524) THEN 'gateway'
            WHEN status BETWEEN 500 AND 599 THEN 'server'
            WHEN status IS NULL THEN 'network'
            ELSE 'fatal' END AS outcome,
       count(*) AS n_fetches,
       count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (logged_at > fetched_at + INTERVAL 1 HOUR) AS n_late,
       avg(elapsed_ms) AS avg_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM fetches JOIN listings USING (prefix)
GROUP BY ALL
