-- The first row of each product in each snapshot, links standing in for missing ids.
SELECT *, coalesce(nullif(product_id, ''), nullif(enlace, '')) AS product_key
FROM snapshot_rows
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prefix, stamp, product_key ORDER BY page_idx, pos) = 1
