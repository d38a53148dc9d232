-- What became of each product that its listing's next snapshot no longer shows.
-- uses: operators/site_observations, operators/snapshots
WITH removals AS (
    SELECT site, o.prefix, next_stamp AS stamp, product_id, sku
    FROM site_observations o JOIN snapshots s USING (prefix, stamp)
    WHERE next_stamp IS NOT NULL AND NOT EXISTS (
        FROM site_observations x WHERE x.prefix = o.prefix AND x.stamp = s.next_stamp AND x.product_id = o.product_id)
), explained AS (
    SELECT *,
           (SELECT min(x.product_id) FROM site_observations x
            WHERE x.prefix = r.prefix AND x.stamp = r.stamp AND x.sku = r.sku AND x.sku != '') AS heir,
           (SELECT min(x.prefix) FROM site_observations x
            WHERE x.site = r.site AND x.product_id = r.product_id AND x.prefix != r.prefix
              AND x.stamp BETWEEN r.stamp - INTERVAL 24 HOURS AND r.stamp + INTERVAL 24 HOURS) AS other,
           EXISTS (FROM site_observations x
                   WHERE x.prefix = r.prefix AND x.product_id = r.product_id AND x.stamp > r.stamp) AS comes_back
    FROM removals r
)
SELECT prefix, stamp, product_id,
       CASE WHEN heir IS NOT NULL THEN 'reissued' WHEN other IS NOT NULL THEN 'moved'
            WHEN comes_back THEN 'returned' ELSE 'gone' END AS fate,
       coalesce(heir, other) AS detail
FROM explained
