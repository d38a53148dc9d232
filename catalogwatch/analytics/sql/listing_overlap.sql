-- How far two listings of a site show the same products.
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY prefix) AS n
    FROM (SELECT DISTINCT site, prefix, product_id FROM snapshot_rows JOIN listings USING (prefix)
          WHERE product_id IS NOT NULL)
)
SELECT a.prefix AS prefix_a, b.prefix AS prefix_b, site, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard, count(*) / least(a.n, b.n) AS containment
FROM shown a JOIN shown b USING (site, product_id)
WHERE a.prefix < b.prefix
GROUP BY a.prefix, b.prefix, site, a.n, b.n
