-- Every row's discount beside that of the previous snapshot's first row with the same key.
-- uses: operators/compared_rows
SELECT prefix, stamp, page_idx, pos, product_id, sku, discount_pct,
       (SELECT first(o.discount_pct ORDER BY o.page_idx, o.pos) FROM compared_rows o
        WHERE NOT o.is_new AND o.prefix = n.prefix AND o.stamp = n.stamp AND o.id_or_sku = n.id_or_sku)
           AS discount_pct_prev
FROM compared_rows n
WHERE is_new
