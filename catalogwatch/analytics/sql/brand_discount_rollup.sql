-- Assortment and discount depth by month, site and brand, with subtotals.
-- uses: operators/site_observations
SELECT (3 - bit_count(grouping(m, s, b)))::INT AS grain,
       coalesce(m, '*') AS snapshot_month, coalesce(s, '*') AS site, coalesce(b, '*') AS brand,
       count(*) AS n_observations, count(DISTINCT product) AS n_products,
       count(*) FILTER (discount_pct > 0) AS n_discounted, count(*) FILTER (discount_pct >= 51) AS n_big,
       avg(discount_pct) FILTER (discount_pct > 0) AS avg_discount
FROM (SELECT strftime(stamp, '%Y-%m') AS m, site AS s, coalesce(brand_label, '') AS b,
             [site, product_id] AS product, discount_pct
      FROM site_observations)
GROUP BY ROLLUP (m, s, b)
HAVING count(*) > 0
