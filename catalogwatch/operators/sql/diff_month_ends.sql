-- What became of each product from one closing snapshot of a month to the next.
-- uses: operators/keyed_products
WITH closing AS (
    SELECT prefix, stamp, lag(stamp) OVER (PARTITION BY prefix ORDER BY stamp) AS prev_stamp
    FROM (SELECT prefix, max(stamp) AS stamp FROM snapshot_rows GROUP BY prefix, date_trunc('month', stamp))
), sides AS (
    SELECT c.prefix, strftime(c.stamp, '%Y-%m') AS snapshot_month, product_key, list_price, sale_price,
           p.stamp = c.stamp AS is_new
    FROM closing c JOIN keyed_products p ON p.prefix = c.prefix AND p.stamp IN (c.stamp, c.prev_stamp)
    WHERE c.prev_stamp IS NOT NULL
)
SELECT prefix, snapshot_month, product_key,
       CASE WHEN o.is_new IS NULL THEN 'NEW'
            WHEN n.is_new IS NULL THEN 'REMOVED'
            WHEN (o.sale_price IS NULL) != (n.sale_price IS NULL)
              OR abs(o.list_price - n.list_price) > 0.01
              OR abs(o.sale_price - n.sale_price) > 0.01 THEN 'CHANGED'
            ELSE 'SAME' END AS change_type,
       o.sale_price AS sale_price_old, n.sale_price AS sale_price_new
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (prefix, snapshot_month, product_key)
