-- The products and differences of each stored run, against the latest earlier run with products.
-- uses: operators/keyed_products
WITH sizes AS (
    SELECT prefix, stamp, count(product_key) AS n_products, count(*) FILTER (discount_pct >= 51) AS n_big
    FROM crawl_runs LEFT JOIN keyed_products USING (prefix, stamp)
    WHERE run_state = 'stored' AND prefix NOT IN (SELECT prefix FROM listings WHERE runner = 'raw')
    GROUP BY ALL
), runs AS (
    SELECT s.*, b.stamp AS prev_stamp, coalesce(b.n_products, 0) AS n_before
    FROM sizes s ASOF LEFT JOIN (FROM sizes WHERE n_products > 0) b ON s.prefix = b.prefix AND s.stamp > b.stamp
)
SELECT r.prefix, r.stamp, prev_stamp, n_products, n_big, n_products - count(o.product_key) AS n_new,
       count(o.product_key) FILTER ((o.sale_price IS NULL) != (n.sale_price IS NULL)
                                    OR abs(o.list_price - n.list_price) > 0.01
                                    OR abs(o.sale_price - n.sale_price) > 0.01
                                    OR abs(o.discount_pct - n.discount_pct) > 0.01) AS n_changed,
       if(n_products = 0, 0, n_before - count(o.product_key)) AS n_removed
FROM runs r
LEFT JOIN keyed_products n ON n.prefix = r.prefix AND n.stamp = r.stamp
LEFT JOIN keyed_products o ON o.prefix = r.prefix AND o.stamp = r.prev_stamp AND o.product_key = n.product_key
GROUP BY r.prefix, r.stamp, prev_stamp, n_products, n_big, n_before
