-- Strict differences between successive snapshots, naming the fields that changed.
-- uses: operators/strict_differences
SELECT coalesce(n.prefix, o.prefix) AS prefix, coalesce(n.stamp, o.stamp) AS stamp,
       coalesce(n.prev_stamp, o.prev_stamp) AS prev_stamp,
       change_type, coalesce(n.product_id, o.product_id) AS diff_key,
       CASE WHEN change_type = 'CHANGED' THEN fields END AS changed_fields,
       o.list_price AS list_price_old, n.list_price AS list_price_new,
       o.sale_price AS sale_price_old, n.sale_price AS sale_price_new,
       o.discount_pct AS discount_pct_old, n.discount_pct AS discount_pct_new,
       o.promo AS promo_old, n.promo AS promo_new
FROM strict_differences
