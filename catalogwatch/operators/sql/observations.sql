-- The first row of each product id in each snapshot.
-- uses: operators/distinct_rows
SELECT *
FROM distinct_rows
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prefix, stamp, product_id ORDER BY page_idx, pos) = 1
