-- The page ranges that pending runs still have to fetch.
-- uses: operators/fetches
WITH wanted AS (
    SELECT prefix, stamp, unnest(range(least(max_pages, max(page_idx) + 1)))::INT AS page_idx
    FROM crawl_runs JOIN listings USING (prefix) LEFT JOIN fetches USING (prefix, stamp)
    WHERE run_state = 'pending'
    GROUP BY prefix, stamp, max_pages
), undone AS (
    SELECT prefix, stamp, page_idx, count(fetch_id) AS n_attempts,
           page_idx - row_number() OVER (PARTITION BY prefix, stamp ORDER BY page_idx) AS island
    FROM wanted LEFT JOIN fetches USING (prefix, stamp, page_idx)
    GROUP BY prefix, stamp, page_idx
    HAVING count(*) FILTER (delivered) = 0
)
SELECT prefix, stamp, min(page_idx) AS from_page, max(page_idx) AS to_page, sum(n_attempts)::BIGINT AS n_attempts
FROM undone
GROUP BY prefix, stamp, island
