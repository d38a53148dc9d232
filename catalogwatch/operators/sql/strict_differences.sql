-- Rows paired by product id, as structs o and n, where one is missing or any compared field differs.
-- uses: operators/compared_rows
SELECT o, n,
       CASE WHEN o.pos IS NULL THEN 'NEW' WHEN n.pos IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       concat_ws(', ',
           CASE WHEN (o.list_price IS NULL) != (n.list_price IS NULL)
                  OR abs(o.list_price - n.list_price) > 0.000001 THEN 'list_price' END,
           CASE WHEN (o.sale_price IS NULL) != (n.sale_price IS NULL)
                  OR abs(o.sale_price - n.sale_price) > 0.000001 THEN 'sale_price' END,
           CASE WHEN (o.discount_pct IS NULL) != (n.discount_pct IS NULL)
                  OR abs(o.discount_pct - n.discount_pct) > 0.000001 THEN 'discount_pct' END,
           CASE WHEN coalesce(o.promo, '') != coalesce(n.promo, '') THEN 'promo' END
       ) AS fields
FROM (FROM compared_rows WHERE NOT is_new) o
FULL JOIN (FROM compared_rows WHERE is_new) n
       ON o.prefix = n.prefix AND o.stamp = n.stamp AND o.product_id IS NOT DISTINCT FROM n.product_id
WHERE change_type != 'CHANGED' OR fields != ''
