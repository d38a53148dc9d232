-- How often a retry with each page size rescued an offset page, and the positions that it left unread.
-- uses: operators/fetches
WITH judged AS (
    SELECT *, status < 400 AND 1 = row_number() OVER (
                  PARTITION BY prefix, stamp, page_idx
                  ORDER BY coalesce(status IN (520, 522, 523, 524), false), attempt, fetch_id) AS won
    FROM fetches
    WHERE runner = 'offset'
)
SELECT site, j.page_size, count(*) AS n_retries, count(*) FILTER (won) AS n_rescued,
       coalesce(sum(l.page_size - j.page_size) FILTER (won AND l.page_size > j.page_size), 0)::BIGINT AS n_unread
FROM judged j JOIN listings l USING (prefix)
WHERE attempt > 1
GROUP BY ALL
