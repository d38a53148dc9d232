-- When, where and at what prices each site's products were seen.
-- uses: operators/site_observations
SELECT site, product_id, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       count(*) AS n_observations, count(DISTINCT prefix) AS n_listings,
       first(sale_price ORDER BY stamp, prefix) FILTER (sale_price > 0) AS first_price,
       last(sale_price ORDER BY stamp, prefix) FILTER (sale_price > 0) AS last_price,
       min(sale_price) FILTER (sale_price > 0) AS min_price,
       max(sale_price) FILTER (sale_price > 0) AS max_price,
       median(sale_price) FILTER (sale_price > 0) AS median_price,
       max(discount_pct) AS max_discount
FROM site_observations
GROUP BY ALL
