-- The exported rows of each listing's newest snapshot.
-- uses: operators/displayed_rows
SELECT prefix, stamp, page_idx, pos, nullif(product_id, '') AS product_id, nullif(name, '') AS name,
       nullif(brand, '') AS brand, list_price, sale_price, discount_pct, nullif(enlace, '') AS enlace,
       coalesce(discount_pct >= 60, false) AS highlight
FROM displayed_rows
