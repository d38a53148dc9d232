-- The observations whose sale price moved by more than a cent.
-- uses: operators/observations
SELECT prefix, product_id, stamp, lag(stamp) OVER timeline AS prev_stamp,
       lag(sale_price) OVER timeline AS sale_price_old, sale_price AS sale_price_new,
       if(sale_price > sale_price_old, 'up', 'down') AS direction
FROM observations
WHERE sale_price IS NOT NULL
WINDOW timeline AS (PARTITION BY prefix, product_id ORDER BY stamp)
QUALIFY abs(sale_price - sale_price_old) > 0.01
