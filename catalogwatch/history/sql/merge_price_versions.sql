-- The longest series of successive snapshots that show a product at the same prices.
-- uses: operators/observations, operators/snapshots
SELECT prefix, product_id, min(stamp) AS valid_from, last(next_stamp ORDER BY stamp) AS valid_to,
       list_price, sale_price, count(*) AS n_snapshots
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY prefix, product_id, list_price, sale_price ORDER BY stamp) AS island
    FROM observations JOIN snapshots USING (prefix, stamp)
)
GROUP BY prefix, product_id, list_price, sale_price, island
