-- Each listing's products with the values they were last seen with.
-- uses: operators/observations, operators/snapshots
SELECT prefix, product_id, min(stamp) OVER product AS first_stamp, stamp AS last_stamp,
       name, brand, list_price, sale_price, discount_pct, next_stamp IS NULL AS is_listed
FROM observations JOIN snapshots USING (prefix, stamp)
WINDOW product AS (PARTITION BY prefix, product_id)
QUALIFY stamp = max(stamp) OVER product
