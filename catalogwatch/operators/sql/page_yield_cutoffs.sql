-- The new products on each browser page, and where stopping at dry pages cuts the run.
WITH tiles AS (
    SELECT DISTINCT prefix, stamp, page_idx, pos,
           CASE WHEN NOT stale THEN coalesce(nullif(data_pid, ''), nullif(links[1].href, '')) END AS tile_key,
           page_idx = min(page_idx) OVER (PARTITION BY prefix, stamp, tile_key) AS is_first
    FROM browser_tiles
), yields AS (
    SELECT prefix, stamp, page_idx, count(pos) AS n_tiles, count(DISTINCT tile_key) FILTER (is_first) AS n_new,
           row_number() OVER (PARTITION BY prefix, stamp ORDER BY page_idx) AS nth
    FROM (SELECT prefix, stamp, page_idx FROM browser_tiles
          UNION SELECT prefix, stamp, page_idx FROM page_fetches WHERE runner IN ('jsonfirst', 'dom'))
    LEFT JOIN tiles USING (prefix, stamp, page_idx)
    GROUP BY prefix, stamp, page_idx
), streaks AS (
    SELECT * EXCLUDE (nth),
           nth - max(if(n_new > 0, nth, 0)) OVER (PARTITION BY prefix, stamp ORDER BY page_idx) AS empty_streak
    FROM yields
)
SELECT *, coalesce(max(empty_streak) OVER earlier, 0) < 1 AS visited_1,
          coalesce(max(empty_streak) OVER earlier, 0) < 2 AS visited_2
FROM streaks
WINDOW earlier AS (PARTITION BY prefix, stamp ORDER BY page_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
