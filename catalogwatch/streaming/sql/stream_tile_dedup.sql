-- Each product's first appearance in a browser run.
SELECT prefix, stamp, coalesce(nullif(data_pid, ''), nullif(links[1].href, '')) AS tile_key, page_idx, pos, seen_at,
       max(page_idx) OVER (PARTITION BY prefix, stamp, tile_key) AS last_page_idx
FROM browser_tiles
WHERE NOT stale AND tile_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prefix, stamp, tile_key ORDER BY page_idx, pos) = 1
