-- The positions that an offset-paged run never read.
-- uses: operators/fetches
WITH starts AS (
    SELECT prefix, stamp, page_size,
           [p FOR p IN string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&')
              IF split_part(p, '=', 1) = 'start'][1] AS parameter
    FROM fetches
    WHERE runner IN ('offset', 'raw') AND delivered AND page_size > 0
), covered AS (
    SELECT prefix, stamp, parameter[7:]::BIGINT AS first_pos, first_pos + page_size - 1 AS last_pos
    FROM starts
    WHERE regexp_full_match(parameter, 'start=[0-9]{1,15}')
)
SELECT later.prefix, later.stamp, max(earlier.last_pos) + 1 AS gap_start, later.first_pos - 1 AS gap_end,
       later.first_pos - 1 - max(earlier.last_pos) AS n_missed
FROM covered later
JOIN covered earlier ON earlier.prefix = later.prefix AND earlier.stamp = later.stamp
                    AND earlier.first_pos < later.first_pos
GROUP BY later.prefix, later.stamp, later.first_pos
HAVING n_missed > 0
