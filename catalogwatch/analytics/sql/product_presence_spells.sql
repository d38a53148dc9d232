-- Each product's unbroken stays in a listing.
-- uses: operators/observations, operators/snapshots
SELECT prefix, product_id, row_number() OVER spells::INT AS spell_no,
       min(stamp) AS first_stamp, max(stamp) AS last_stamp, count(*) AS n_snapshots,
       min(seq) - lag(max(seq)) OVER spells - 1 AS n_missed, count(next_stamp) < count(*) AS is_open
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY prefix, product_id ORDER BY stamp) AS island
    FROM observations JOIN snapshots USING (prefix, stamp)
)
GROUP BY prefix, product_id, island
WINDOW spells AS (PARTITION BY prefix, product_id ORDER BY min(stamp))
