-- Differences between successive snapshots, ignoring prices that merely went missing.
-- uses: operators/compared_rows
SELECT coalesce(n.prefix, o.prefix) AS prefix, coalesce(n.stamp, o.stamp) AS stamp,
       coalesce(n.prev_stamp, o.prev_stamp) AS prev_stamp,
       CASE WHEN o.pos IS NULL THEN 'NEW' WHEN n.pos IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       coalesce(n.id_or_link, o.id_or_link) AS diff_key,
       o.brand AS brand_old, n.brand AS brand_new,
       o.list_price AS list_price_old, n.list_price AS list_price_new,
       o.sale_price AS sale_price_old, n.sale_price AS sale_price_new,
       o.discount_pct AS discount_pct_old, n.discount_pct AS discount_pct_new,
       o.enlace AS enlace_old, n.enlace AS enlace_new
FROM (FROM compared_rows WHERE NOT is_new) o
FULL JOIN (FROM compared_rows WHERE is_new) n
       ON o.prefix = n.prefix AND o.stamp = n.stamp AND o.id_or_link IS NOT DISTINCT FROM n.id_or_link
WHERE o.pos IS NULL OR n.pos IS NULL
   OR abs(o.list_price - n.list_price) > 0.01
   OR abs(o.sale_price - n.sale_price) > 0.01
   OR abs(o.discount_pct - n.discount_pct) > 0.01
