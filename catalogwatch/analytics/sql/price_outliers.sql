-- Prices more than tenfold away from the product's median in its site.
-- uses: operators/site_observations
SELECT prefix, stamp, product_id, sale_price, median(sale_price) FILTER (sale_price > 0) OVER product AS median_price,
       CASE WHEN sale_price * 10 < median_price THEN 'low'
            WHEN sale_price > 10 * median_price THEN 'high' END AS direction
FROM site_observations
WINDOW product AS (PARTITION BY site, product_id)
QUALIFY count(*) FILTER (sale_price > 0) OVER product >= 5 AND direction IS NOT NULL
