-- Products that one launch saw at different prices in different listings.
-- uses: operators/observations
SELECT batch_id, product_id, count(DISTINCT prefix) AS n_listings,
       min(sale_price) AS min_price, max(sale_price) AS max_price,
       first(prefix ORDER BY sale_price, prefix) AS cheapest_prefix,
       first(prefix ORDER BY sale_price DESC, prefix) AS dearest_prefix
FROM observations JOIN crawl_runs USING (prefix, stamp)
WHERE sale_price > 0
GROUP BY ALL
HAVING n_listings >= 2 AND max_price - min_price > 0.01
