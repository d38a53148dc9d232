-- Two or more price cuts of a product without a rise in between.
-- uses: operators/observations
WITH steps AS (
    SELECT prefix, product_id, stamp, sale_price,
           lag(sale_price) OVER (PARTITION BY prefix, product_id ORDER BY stamp) AS earlier
    FROM observations
    WHERE sale_price > 0
), streaks AS (
    SELECT *, max(stamp) FILTER (sale_price - earlier > 0.01)
                  OVER (PARTITION BY prefix, product_id ORDER BY stamp) AS last_rise
    FROM steps
)
SELECT prefix, product_id, min(stamp) AS first_cut, max(stamp) AS last_cut, count(*) AS n_cuts,
       first(earlier ORDER BY stamp) AS price_before, last(sale_price ORDER BY stamp) AS price_after
FROM streaks
WHERE earlier - sale_price > 0.01
GROUP BY prefix, product_id, last_rise
HAVING n_cuts >= 2
