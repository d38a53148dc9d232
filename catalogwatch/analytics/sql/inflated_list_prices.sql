-- Discounts made by raising the list price.
-- uses: operators/observations
SELECT prefix, stamp, product_id, lag(stamp) OVER timeline AS prev_stamp,
       lag(if(list_price > 0, list_price, sale_price)) OVER timeline AS regular_old,
       lag(sale_price) OVER timeline AS sale_price_old,
       list_price, sale_price, list_price / regular_old AS raise_factor
FROM observations
WHERE sale_price > 0
WINDOW timeline AS (PARTITION BY prefix, product_id ORDER BY stamp)
QUALIFY list_price > sale_price AND list_price > 1.1 * regular_old AND sale_price >= 0.99 * sale_price_old
