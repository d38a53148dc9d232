-- Each listing's price level, chained from the products that successive snapshots share.
-- uses: operators/observations, operators/snapshots
WITH ratios AS (
    SELECT s.prefix, s.stamp, n.sale_price / o.sale_price AS ratio
    FROM snapshots s
    JOIN observations n ON n.prefix = s.prefix AND n.stamp = s.stamp
    JOIN observations o ON o.prefix = s.prefix AND o.stamp = s.prev_stamp AND o.product_id = n.product_id
    WHERE n.sale_price > 0 AND o.sale_price > 0 AND ratio BETWEEN 0.1 AND 10
)
SELECT *, 100 * product(step_ratio) OVER (PARTITION BY prefix ORDER BY stamp) AS price_index
FROM (SELECT prefix, stamp, count(ratio) AS n_matched, coalesce(geomean(ratio), 1) AS step_ratio
      FROM snapshots LEFT JOIN ratios USING (prefix, stamp)
      GROUP BY ALL)
