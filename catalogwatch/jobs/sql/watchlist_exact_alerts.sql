-- The alerts that the history raises on new or changed products of watched brands.
-- uses: operators/strict_differences, operators/parse_watchlists
SELECT watchlist_id, n.stamp AS stamp, change_type,
       row_number() OVER (PARTITION BY watchlist_id, n.stamp, change_type
                          ORDER BY match_key, n.discount_pct DESC, n.page_idx, n.pos) AS alert_no,
       n.product_id AS product_id, match_key AS brand, n.name AS name, n.list_price AS list_price,
       n.sale_price AS sale_price, n.discount_pct AS discount_pct, n.promo AS promo, n.enlace AS enlace
FROM parse_watchlists
JOIN watchlists w USING (watchlist_id)
JOIN strict_differences ON n.prefix = w.prefix AND n.brand_label = match_key
WHERE match_rule = 'exact' AND n.discount_pct >= coalesce(threshold, 51)
