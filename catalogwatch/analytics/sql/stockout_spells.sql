-- Each series of out-of-stock observations, with the observations before and after it.
-- uses: operators/observations
WITH stocked AS (
    FROM observations WHERE coalesce(availability, '') NOT IN ('OutOfStock', 'out_of_stock')
)
SELECT o.prefix, o.product_id, min(o.stamp) AS out_from, count(*) AS n_observations,
       later.stamp AS restocked_at, earlier.sale_price AS price_before, later.sale_price AS price_after
FROM observations o
ASOF LEFT JOIN stocked earlier
            ON o.prefix = earlier.prefix AND o.product_id = earlier.product_id AND o.stamp > earlier.stamp
ASOF LEFT JOIN stocked later
            ON o.prefix = later.prefix AND o.product_id = later.product_id AND o.stamp < later.stamp
WHERE o.availability IN ('OutOfStock', 'out_of_stock')
GROUP BY ALL
