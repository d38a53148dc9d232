-- The products of each listing's newest snapshot.
-- uses: operators/displayed_rows
SELECT prefix, stamp, page_idx, pos, product_id, name, brand, list_price, sale_price, discount_pct FROM displayed_rows
