-- How prices moved when each promotion badge appeared.
-- uses: operators/observations, operators/snapshots
WITH priced AS (
    SELECT prefix, stamp, prev_stamp, product_id, sale_price,
           nullif(regexp_replace(promo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS promo
    FROM observations JOIN snapshots USING (prefix, stamp)
    WHERE sale_price > 0
)
SELECT n.promo, count(*) AS n_starts,
       count(*) FILTER (o.sale_price - n.sale_price > 0.01) AS n_cheaper,
       count(*) FILTER (n.sale_price - o.sale_price > 0.01) AS n_dearer,
       median(n.sale_price / o.sale_price) AS median_ratio
FROM priced n JOIN priced o ON o.prefix = n.prefix AND o.stamp = n.prev_stamp AND o.product_id = n.product_id
WHERE n.promo IS NOT NULL AND n.promo IS DISTINCT FROM o.promo
GROUP BY n.promo
