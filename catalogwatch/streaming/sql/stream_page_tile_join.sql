-- Each loaded browser page with the tiles seen within ten minutes.
-- uses: operators/fetches
SELECT f.fetch_id, f.prefix, f.page_idx, count(seen_at) AS n_tiles, count(*) FILTER (stale) AS n_stale,
       max(seen_at) AS last_seen_at
FROM fetches f
LEFT JOIN (SELECT DISTINCT * FROM browser_tiles) t
       ON t.fetch_id = f.fetch_id AND seen_at BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTES
WHERE runner IN ('jsonfirst', 'dom') AND status = 200
GROUP BY ALL
