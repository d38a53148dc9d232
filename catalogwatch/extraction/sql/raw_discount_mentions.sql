-- The cards of each raw snapshot that mention 50% literally, and those that state 50% or more.
SELECT prefix, stamp, count(*) AS n_rows,
       count(*) FILTER (contains(price_raw, '50%') OR contains(price_raw, '50 %')) AS n_mentions,
       count(*) FILTER (stated >= 50) AS n_at_least, max(stated) AS max_percent
FROM (
    SELECT DISTINCT *,
           [try_cast(replace(number, ',', '.') AS DOUBLE)
            FOR number IN regexp_extract_all(price_raw, '([0-9][0-9.,]*) ?%', 1)] AS percentages,
           list_max([percentage FOR percentage IN percentages IF percentage <= 100]) AS stated
    FROM raw_snapshot_rows
)
GROUP BY ALL
