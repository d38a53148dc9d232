-- The attempt that supplies each HTML page.
-- uses: operators/fetches
WITH judged AS (
    SELECT *,
           if(runner = 'raw', delivered, coalesce(status < 400, false)) AS success,
           CASE runner
               WHEN 'offset' THEN coalesce(status IN (520, 522, 523, 524), false)
               WHEN 'raw' THEN coalesce(status IN (403, 429) OR status BETWEEN 500 AND 599, true)
               ELSE false
           END AS retryable
    FROM fetches
    WHERE runner IN ('offset', 'search', 'raw')
)
SELECT prefix, stamp, page_idx,
       CASE WHEN success THEN 'ok' WHEN retryable THEN 'exhausted' ELSE 'fatal' END AS outcome,
       CASE WHEN success THEN judged.fetch_id END AS fetch_id,
       CASE WHEN success THEN page_size END AS used_size,
       count(*) OVER (PARTITION BY prefix, stamp, page_idx) AS n_attempts
FROM judged
QUALIFY row_number() OVER (PARTITION BY prefix, stamp, page_idx ORDER BY retryable, attempt, judged.fetch_id) = 1
