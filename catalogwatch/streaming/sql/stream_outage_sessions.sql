-- Each listing's series of three or more failed fetches at most five minutes apart.
-- uses: operators/fetches
WITH failures AS (
    SELECT prefix, fetched_at, status,
           fetched_at - lag(fetched_at) OVER (PARTITION BY prefix ORDER BY fetched_at) AS pause
    FROM fetches
    WHERE NOT delivered
)
SELECT prefix, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
       count(*) FILTER (status IN (403, 429)) AS n_throttled
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER (PARTITION BY prefix ORDER BY fetched_at) AS outage
    FROM failures
)
GROUP BY prefix, outage
HAVING n_failures >= 3
